"""Tests that XML parsing matches Python's ElementTree. All payloads are synthetic."""

import random
import re
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from casewright.functions.audit_payloads import (
    is_plain_payload,
    extract_field_ids,
    classify_payload,
)
from casewright.functions.xml import extract_production_id
from casewright.operators.audit_log import extract_choice_events, explode_field_nodes
from tests.helpers import assert_rows_equal, edit, collect_rows

ROOT_TAGS = ["auditElement"] * 12 + ["legacyAudit", "AuditElement"]
ATTRIBUTES = [' id="7" name="Issue"', ' id="70" name="R&amp;D &amp;lt; é"'] * 8 + [
    "",
    ' id="8"',
    ' name="Swapped" id="9"',
    " id=' 10 ' name='single \"quotes\"'",
    ' id="x" name=""',
    ' id="1.5" name=" padded "',
    ' id="99999999999999999999" name="&#233; &apos; > 📎"',
    ' id="11" id="11"',
    ' ID="13" Name="Other case"',
    ' name="Doc ID=5 > 3" id="7"',
    """ NAME="x" Id='1' name="a ID='2' > b" id="8" iD="9\"""",
    " id='14' name='quotes ID=\"1\"'",
    ' id="12" name="a & b"',
]
CHILDREN = ["<setChoice>1</setChoice>", "<unsetChoice>1</unsetChoice>"] * 12 + [
    "<setChoice>22</setChoice>",
    "<setChoice> 3\n</setChoice>",
    "<setChoice></setChoice>",
    "<unsetChoice/>",
    '<setChoice by="a/b" />',
    '<unsetChoice by="x">4</unsetChoice >',
    "<setChoice>n/a &amp; more</setChoice>",
    "<setChoice><![CDATA[5]]></setChoice>",
    "<SetChoice>6</SetChoice>",
    "<group><setChoice>7</setChoice></group>",
    '<field id="5" name="Inner"><setChoice>8</setChoice></field>',
    "<oldValue/><newValue>text &lt;b&gt; 確認</newValue>",
    "<!-- <setChoice>9</setChoice> -->",
    "<setChoice>1</unsetChoice>",
    "<newValue>\x01</newValue>",
    "\n  ",
]


def generate_random_payload(rng):
    def generate_field_node():
        children = "".join(rng.choices(CHILDREN, k=rng.randrange(4)))
        text = f"<field{rng.choice(ATTRIBUTES)}>{children}</field>"
        return rng.choice(
            [text] * 12 + [f"<batch>{text}</batch>", f"\n {text}", "<field/>"]
        )

    def generate_root():
        tag = rng.choice(ROOT_TAGS)
        return f"<{tag}>{''.join(generate_field_node() for _ in range(rng.randrange(4)))}</{tag}>"

    text = generate_root()
    edge_cases = [
        f'<?xml version="1.0"?>{text}',
        text + generate_root(),
        text[: rng.randrange(len(text))],
    ]
    return rng.choice([text] * 8 + edge_cases + [f"{text}\n", f"{text}<"])


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(7)
    edge_cases = [None, "", " \n", "text", "<auditElement/>", edit(7, *range(1, 3000))]
    edge_cases += ['<auditElement><imaging profile="Mono"/></auditElement>']
    random_payloads = [generate_random_payload(rng) for _ in range(3000)]
    plain_payloads = [
        edit(7, *rng.choices([1, -1, 22, -22], k=rng.randrange(5))) for _ in range(200)
    ]
    return list(enumerate(edge_cases + random_payloads + plain_payloads))


@pytest.fixture(scope="module")
def audit(spark, payloads):
    return spark.createDataFrame(payloads, "id long, details string")


def parse_xml(text):
    content = re.sub(r"^<\?xml [^>]*\?>", "", text or "")
    try:
        return ElementTree.fromstring(f"<all>{content}</all>")
    except ElementTree.ParseError:
        return None


def enumerate_field_nodes(text):
    tree = parse_xml(text)
    return enumerate([] if tree is None else tree.findall("auditElement/field"), 1)


def parse_int(text):
    return int(text) if re.fullmatch(r"\s*[0-9]{1,18}\s*", text or "") else None


def test_payloads_cover_both_parsing_paths(audit):
    plain_count = audit.filter(is_plain_payload(F.col("details"))).count()
    assert 200 < plain_count < audit.count() - 200


def test_explode_field_nodes(audit, payloads):
    def get_first_child_text(node, tag):
        return (node.findtext(tag) or "").strip() or None

    expected = [
        (row_id, node_number, parse_int(node.get("id")), node.get("name"))
        + (
            get_first_child_text(node, "setChoice"),
            get_first_child_text(node, "unsetChoice"),
        )
        for row_id, text in payloads
        for node_number, node in enumerate_field_nodes(text)
    ]
    columns = "id node_number field_id field_name set_choice unset_choice"
    assert_rows_equal(explode_field_nodes(audit), columns, expected)
    without_nodes = [
        (row_id, *[None] * 5)
        for row_id, text in payloads
        if not list(enumerate_field_nodes(text))
    ]
    assert_rows_equal(
        explode_field_nodes(audit, keep_empty=True), columns, expected + without_nodes
    )


def test_extract_choice_events_preserves_order(audit, payloads):
    expected = [
        (row_id, node_number, child.tag == "setChoice", parse_int(child.text))
        for row_id, text in payloads
        for node_number, node in enumerate_field_nodes(text)
        for child in node
        if child.tag in ("setChoice", "unsetChoice")
        and parse_int(child.text) is not None
    ]
    events_df = extract_choice_events(explode_field_nodes(audit)).orderBy(
        "id", "node_number", "step_number"
    )
    assert collect_rows(events_df, "id node_number is_set choice_id") == expected


def test_classify_payload(audit, payloads):
    def get_expected_verdict(text):
        if not (text or "").strip():
            return "missing"
        if parse_xml(text) is None:
            return "malformed"
        if parse_xml(text).find("auditElement") is None:
            return "other_root"
        return "ok" if list(enumerate_field_nodes(text)) else "no_fields"

    classified_df = audit.withColumn("verdict", classify_payload(F.col("details")))
    assert_rows_equal(
        classified_df,
        "id verdict",
        [(row_id, get_expected_verdict(text)) for row_id, text in payloads],
    )


def test_extract_field_ids_uses_text_matching(spark):
    cases = {
        '<auditElement><FIELD ID="7"': [7],
        '<field id="70"/><field id="70"/><field id="8"/>': [70, 8],
        '<field name="Swapped" id="7"/><field id="07"/>': [],
    }
    df = spark.createDataFrame([(text,) for text in cases], "details string")
    assert (
        dict(collect_rows(df.withColumn("ids", extract_field_ids(F.col("details")))))
        == cases
    )


def test_extract_production_id_from_file_details(spark):
    cases = {
        "<productionid>7</productionid>": 7,
        "<productionid> 7\n</productionid>": 7,
        "<productionid>7</productionid><productionid>8</productionid>": 7,
        '<?xml version="1.0"?><dpi>300</dpi><productionid>7</productionid>': 7,
        "<image><productionid>6</productionid></image><productionid>7</productionid>": 7,
        "<productionid/><productionid>8</productionid>": None,
        "<productionid>7</productionid><dpi>": None,
        "<ProductionId>7</ProductionId>": None,
        "<productionid>7.0</productionid>": None,
        "<productionid>99999999999999999999</productionid>": None,
        "<productionid>7</product": None,
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "details string")
    assert (
        dict(collect_rows(df.withColumn("named", extract_production_id("details"))))
        == cases
    )

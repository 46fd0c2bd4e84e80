"""Column expressions for parsing the XML payload of an audit record.

An edit payload looks like this, with any number of fields and choices::

    <auditElement><field id="7" name="Privilege"><setChoice>8</setChoice></field></auditElement>

A *node* is a ``field`` element directly under a top-level ``auditElement``. Its values are
``field_id``, ``field_name``, the first ``set_choice`` and ``unset_choice``, and ``steps``: all of
its choices in order, each as ``setChoice>8`` or ``unsetChoice>8``.

The platform writes nearly every payload in one *plain* format, which has a fast path. A single
anchored regex validates the format, guaranteeing well-formed XML, and string functions then parse
it several times faster than an XML parser. All other payloads fall back to ``from_xml``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.xml import XML_SPACE, parse_xml_fragment

# XML entities allowed in a plain payload. "&amp;" comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}

# List the ASCII characters individually so that Java matches them with a single table lookup. A
# character class built from several ranges is many times slower on a busy executor.
_ASCII = re.escape(
    "".join(char for char in map(chr, range(32, 127)) if char not in '<>&"')
)
_TEXT = rf"(?:[{_ASCII}]++|[\x80-\x{{D7FF}}]++|{'|'.join(_ENTITIES)})*+"
_PLAIN_VALUE = (
    "<setChoice>[0-9]++</setChoice>|<unsetChoice>[0-9]++</unsetChoice>"
    f"|<oldValue/>|<oldValue>{_TEXT}</oldValue>|<newValue>{_TEXT}</newValue>"
)
_PLAIN_NODE = f'<field id="[0-9]++" name="{_TEXT}">(?:{_PLAIN_VALUE})*+</field>'
_PLAIN_OTHER = f'<imaging profile="{_TEXT}"/>|<query>{_TEXT}</query>'
_PLAIN_PAYLOAD = (
    rf"\A<auditElement(?:/|>(?:(?:{_PLAIN_NODE})++|{_PLAIN_OTHER})</auditElement)>\z"
)

# from_xml groups children by name. Wrapping each choice in a choiceStep preserves document order.
_CHOICE_START = r"<(?:un)?setChoice[\s/>]"
_CHOICE_END = r"""</(?:un)?setChoice\s*>|<(?:un)?setChoice(?:\s(?:"[^"]*"|'[^']*'|[^"'>/])*+)?/>"""
# from_xml is also case-insensitive, so attributes such as "ID" are renamed. The regex consumes
# whole attributes from the tag start or the previous match, so quoted text is never modified.
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
_CASE_VARIANT_ATTRIBUTE = rf"(?!id|name)(?i:id|name){_ATTRIBUTE_VALUE}"
_OTHER_ATTRIBUTES = (
    rf"(?:\s++(?!{_CASE_VARIANT_ATTRIBUTE})[^\s=<>/]++{_ATTRIBUTE_VALUE})*+"
)
_CASE_VARIANT_PATTERN = (
    rf"((?:<[^\s<>/]++|\G(?!\A)){_OTHER_ATTRIBUTES}\s++)({_CASE_VARIANT_ATTRIBUTE})"
)
_SCHEMA = """auditElement array<struct<field: array<struct<
    _id: string, _name: string, choiceStep: array<struct<setChoice: string, unsetChoice: string>>
>>>>"""
_CHOICE_TAGS = {"set_choice": "setChoice", "unset_choice": "unsetChoice"}


def is_plain_payload(details: Column) -> Column:
    """Check whether the payload is well-formed and in the platform's plain format."""
    return details.rlike(_PLAIN_PAYLOAD)


def split_plain_payload(details: Column) -> Column:
    """Split a plain payload before each node, so that element N is the text of node N (1-based)."""
    return F.split(details, "<field ")


def extract_plain_node_values(node_text: Column) -> dict[str, Column]:
    """Extract the values of one node returned by :func:`split_plain_payload`."""
    escaped_name = name = F.substring_index(
        F.substring_index(node_text, '"', 4), '"', -1
    )
    for entity, character in _ENTITIES.items():
        name = F.replace(name, F.lit(entity), F.lit(character))
    first_choices = {
        column: F.get(F.regexp_extract_all(node_text, F.lit(f"<{tag}>([0-9]+)")), 0)
        for column, tag in _CHOICE_TAGS.items()
    }
    return {
        "field_id": F.substring_index(
            F.substring_index(node_text, '"', 2), '"', -1
        ).try_cast("long"),
        "field_name": F.when(node_text.contains("&"), name).otherwise(escaped_name),
        **first_choices,
        "steps": F.regexp_extract_all(node_text, F.lit("<((?:un)?setChoice>[0-9]+)")),
    }


def _extract_parsed_node_values(node: Column) -> Column:
    steps = node["choiceStep"]

    def get_first_choice(tag: str) -> Column:
        text = F.trim(F.get(F.array_compact(steps[tag]), 0), F.lit(XML_SPACE))
        return F.when(text != "", text)

    def format_step(step: Column) -> Column:
        return F.coalesce(
            *[F.concat(F.lit(f"{tag}>"), step[tag]) for tag in _CHOICE_TAGS.values()]
        )

    return F.struct(
        node["_id"].try_cast("long").alias("field_id"),
        node["_name"].alias("field_name"),
        *[get_first_choice(tag).alias(column) for column, tag in _CHOICE_TAGS.items()],
        F.transform(steps, format_step).alias("steps"),
    )


def _read_payload(details: Column, extract: Callable[[Column], Column]) -> Column:
    renamed = F.regexp_replace(details, _CASE_VARIANT_PATTERN, "$1other-$2")
    wrapped = F.regexp_replace(renamed, _CHOICE_START, "<choiceStep>$0")
    wrapped = F.regexp_replace(wrapped, _CHOICE_END, "$0</choiceStep>")
    return parse_xml_fragment(wrapped, _SCHEMA, ["auditElement", "field"], extract)


def _get_field_nodes(payload: Column) -> Column:
    return F.flatten(F.array_compact(payload["auditElement"]["field"]))


def parse_nodes(details: Column) -> Column:
    """Parse any payload into an array of node structs; null if malformed or under another root."""
    return F.transform(
        _read_payload(details, _get_field_nodes), _extract_parsed_node_values
    )


def classify_payload(details: Column) -> Column:
    """Classify a payload as ``missing``, ``malformed``, ``other_root``, ``no_fields`` or ``ok``.

    The first matching status is returned.
    """

    def classify(payload: Column) -> Column:
        return (
            F.when(payload["auditElement"].isNull(), "other_root")
            .when(F.size(_get_field_nodes(payload)) > 0, "ok")
            .otherwise("no_fields")
        )

    return (
        F.when(details.isNull() | ~details.rlike(r"\S"), "missing")
        .when(
            is_plain_payload(details),
            F.when(details.contains("<field "), "ok").otherwise("no_fields"),
        )
        .otherwise(F.coalesce(_read_payload(details, classify), F.lit("malformed")))
    )


def extract_field_ids(details: Column) -> Column:
    """Extract the distinct ids that appear as ``field id="N"``, even in malformed XML."""
    matches = F.regexp_extract_all(details, F.lit(r'(?i)field id="([1-9][0-9]{0,17})"'))
    return F.array_distinct(matches.cast("array<long>"))

"""Helpers for parsing XML fragments stored in string columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column

XML_SPACE = " \t\r\n"

_CORRUPT_RECORD_COLUMN = "_malformed"
_WRAPPER_TAG = "casewright-fragment"
_DECLARATION = r"\A\uFEFF?\s*<\?xml\s[^>]*\?>"


def parse_xml_fragment(
    text: ColumnOrName,
    schema: str,
    element_names: Iterable[str],
    extract: Callable[[Column], Column],
) -> Column:
    """Parse an XML fragment and apply ``extract`` to the result; null if the XML is malformed.

    The fragment may have a leading XML declaration and several top-level elements, which
    ``schema`` describes. ``from_xml`` requires a single root, ignores its name and matches all
    other names case-insensitively. The text is therefore wrapped in a root element, and elements
    that differ from ``element_names`` only in case are renamed so that they do not match.
    """
    names_pattern = "|".join(element_names)
    case_variant_pattern = (
        rf"</?(?!(?:{names_pattern})[\s/>])(?=(?i:{names_pattern})[\s/>])"
    )
    content = F.regexp_replace(
        F.regexp_replace(text, _DECLARATION, ""), case_variant_pattern, "$0other-"
    )
    parsed = F.from_xml(
        F.concat(F.lit(f"<{_WRAPPER_TAG}>"), content, F.lit(f"</{_WRAPPER_TAG}>")),
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "ignoreSurroundingSpaces": "false",
        },
    )
    # Bind the result to a lambda variable via a one-element array so the text is parsed only once.
    return F.transform(
        F.array(parsed),
        lambda root: F.when(root[_CORRUPT_RECORD_COLUMN].isNull(), extract(root)),
    )[0]


def extract_production_id(details: ColumnOrName) -> Column:
    """Extract the integer in the first top-level ``productionid`` element of a file's details.

    Nearly all values contain only that element, so a regex fast path avoids the XML parser.
    """
    tag = "productionid"
    regex_id = F.get(
        F.regexp_extract_all(details, F.lit(rf"\A<{tag}>([0-9]+)</{tag}>\z")), 0
    )
    parsed_id = parse_xml_fragment(
        details, f"{tag} array<string>", [tag], lambda root: F.get(root[tag], 0)
    )
    return F.coalesce(
        regex_id, F.when(as_column(details).contains(tag), parsed_id)
    ).try_cast("long")

"""Finding the embedded area-statistics JSON in a fetched landing page."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id of the <script> element that holds the area array on a landing page.
AREA_SCRIPT_ID = "getAreaStat"


def script_pattern(script_id: str = AREA_SCRIPT_ID) -> str:
    """Java regex for the ``<script>`` whose id attribute is exactly ``script_id``.

    Tag and attribute names match in either case, and quoted values may hold ``>``. Group 1 is the element's
    content, across line breaks, up to the first closing tag.
    """
    rest = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
    value = re.escape(script_id)
    return (rf"""(?s)<(?i:script)(?=\s){rest}?\s(?i:id)\s*=\s*(?:"{value}"|'{value}'|{value}(?=[\s>])){rest}>"""
            r"""(.*?)</(?i:script)\s*>""")


def has_script(body: Column, script_id: str = AREA_SCRIPT_ID) -> Column:
    return body.rlike(script_pattern(script_id))


def script_content(body: Column, script_id: str = AREA_SCRIPT_ID) -> Column:
    return F.regexp_extract(body, script_pattern(script_id), 1)


def bracketed(text: Column) -> Column:
    """Text from the first ``[`` to the last ``]``, or ``""`` when there is none."""
    return F.regexp_extract(text, r"(?s)\[.*\]", 0)

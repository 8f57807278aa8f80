"""Reading physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO


def get_query_plan(rows) -> str:
    with redirect_stdout(StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))

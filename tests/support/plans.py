"""Physical plans as text."""

import io
from contextlib import redirect_stdout


def get_query_plan(rows):
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()

"""Reference SQL kept beside the queries it describes.

Each ``.sql`` file in this folder states, in plain SQL over the raw tables,
what one query returns. Tests run the file in DuckDB and compare its rows with
the Spark query's rows. A file may reuse another with an ``@name@`` marker,
which is replaced by the parenthesised text of ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def read_sql(name: str) -> str:
    """Text of ``name.sql`` with its ``@other@`` markers expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + read_sql(m.group(1)) + ")", text)

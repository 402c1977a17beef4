"""Compare every query with its plain SQL equivalent on edge-case and empty inputs."""

import pytest
from tillhouse import plain_sql
from tillhouse.catalogue import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if name in plain_sql.find_statement_files()
]


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

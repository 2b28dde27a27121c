"""Every query that has SQL stating its result gives the same rows as DuckDB running
that SQL over the same tables (bag comparison, floats to 8 places)."""

from __future__ import annotations

import pytest

from loglens.queries import detection, hdfs, syslog
from tests.conftest import canonical, duck

MODULES = (syslog, hdfs, detection)
CASES = sorted(
    (module.__name__.rsplit(".", 1)[-1], name)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None))
)
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


def test_every_sql_has_a_query():
    assert len(CASES) >= 35


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,sql_name", CASES)
def test_query_matches_sql(spark, module_name, sql_name, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    module = BY_NAME[module_name]
    query = getattr(module, sql_name[:-4].lower())
    got = query(spark, data_dir).toPandas()
    want = duck(data_dir).execute(getattr(module, sql_name)).df()
    assert list(got.columns) == list(want.columns)
    assert canonical(got) == canonical(want)

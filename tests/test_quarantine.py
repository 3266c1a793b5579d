"""Row-by-row loading: reasons against SQL, and nothing lost between the loaded and the quarantined rows."""

import uuid

import pytest

from oracle import assert_same
from tablecraft.operators import quarantine as Q
from tablecraft.plans import catalogue_quarantine as C


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reasons_and_conservation(spark, data_root, scale):
    tables_dir, namespace = f"{data_root}/{scale}", f"catalogue_{uuid.uuid4().hex[:8]}"
    assert_same(C.load_with_quarantine(spark, tables_dir, namespace), tables_dir, C.BROKEN_RULES_SQL)
    for table in C.RULES:
        loaded, kept_out = spark.table(f"{namespace}.{table}"), spark.table(f"{namespace}.{table}_quarantine")
        both = loaded.unionAll(kept_out.drop("broken"))
        incoming = C.incoming_rows(spark, tables_dir, table)
        assert loaded.schema.simpleString() == incoming.schema.simpleString()
        assert both.exceptAll(incoming).isEmpty() and incoming.exceptAll(both).isEmpty()
        assert kept_out.filter("size(broken) = 0").isEmpty() and loaded.count() > 0


def test_a_quarantined_parent_takes_its_children_along(spark):
    parents = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (3, "b")], "id int, name string")
    children = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, None), (5, 3)], "id int, parent int")
    name = f"parents_{uuid.uuid4().hex[:8]}"
    folder = spark.conf.get("spark.checkpoint.dir") + "/" + name
    loaded, kept_out = Q.load_valid_rows(parents, [Q.required("name"), Q.unique("id")], name, folder)
    assert [tuple(r) for r in loaded.collect()] == [(1, "a")]
    assert sorted((r.id, r.broken[0]["rule"]) for r in kept_out.collect()) == [(2, "required"), (3, "unique"), (3, "unique")]
    judged = Q.with_broken_rules(children, [Q.reference("parent", "parents", "id")], {"parents": loaded})
    assert sorted(r.id for r in judged.collect() if r.broken) == [2, 3, 5]


def test_each_row_lists_all_its_broken_rules(spark):
    rows = spark.createDataFrame([(9, "xyz"), (None, None), (3, "ab")], "n int, t string")
    rules = [Q.between("n", 1, 5), Q.max_length("t", 2), Q.one_of("t", ["ab", "c"])]
    got = {r.n: [tuple(b) for b in r.broken] for r in Q.with_broken_rules(rows, rules).collect()}
    assert got == {9: [("n", "range"), ("t", "length"), ("t", "domain")], None: [], 3: []}

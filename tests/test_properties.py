"""Properties that hold for any input: partitioning never changes results, counts add up."""

from __future__ import annotations
from supplylens.plans.weekly import Analyses
from supplylens.sources.tables import SupplyTables, load_tables
from tests.oracle import normalise, sort_key


def _rows(df):
    return sorted(normalise(tuple(r) for r in df.collect()), key=sort_key)


def test_repartitioning_changes_nothing(spark, odd):
    base = load_tables(spark, odd)
    shuffled = SupplyTables(**{name: df.repartition(n) for (name, df), n in zip(base.as_dict().items(), (3, 1, 7, 13, 5))})
    a, b = Analyses(base, persist=False), Analyses(shuffled, persist=False)
    assert _rows(a.actions) == _rows(b.actions)
    assert _rows(a.summary) == _rows(b.summary)
    assert _rows(a.report()) == _rows(b.report())

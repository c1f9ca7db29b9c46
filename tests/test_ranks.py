"""Recomputed ranks: right in groups of any kind, with few moves of the lines."""

from collections import Counter
from decimal import Decimal

from sheetlake.operators.analysis import recomputed_ranks

SCHEMA = ("file_id bigint, product string, banco string, monto decimal(10,2), participacion decimal(10,4), "
          "ranking decimal(10,2), periodo string, tipo_entidad string")


def test_ranks_over_all_sizes_of_balances(spark, capsys):
    balances = [None, "0", "-5", "0.01", "0.99", "1", "1.01", "1.99", "2", "2", "3.99", "4", "1024", "1024", "1023.99", "99999999.99"]
    rows = [(file_id, "depositos", None if n == 6 else f"Banco {n}", balance and Decimal(balance), None, Decimal(n), periodo, kind)
            for file_id, periodo, kind in ((1, "Ene-2020", "A"), (1, None, "A"), (1, None, None), (None, "Ene-2020", "A"))
            for n, balance in enumerate(balances)]
    ranks = recomputed_ranks(spark.createDataFrame(rows + rows[:20], SCHEMA))
    expected = [(r[0], r[2], r[6], r[7], r[3], r[5],
                 1 + sum(o[3] is not None and o[3] > r[3] and (o[0], o[6], o[7]) == (r[0], r[6], r[7]) for o in rows)
                 if r[3] is not None and r[3] > 0 else None) for r in rows if r[2] is not None]
    assert Counter(map(tuple, ranks.collect())) == Counter(expected)
    capsys.readouterr()
    ranks.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # the distinct lines are found once, for the ranks and for the counts
    assert final.count("FileScan") + final.count("Scan ExistingRDD") == 1 and "ReusedExchange" in final

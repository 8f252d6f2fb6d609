"""School sheets and total lines, on small made-up rows."""

from __future__ import annotations

import random
from decimal import Decimal

from erario.operators.cube import spending_cube, unusual_amounts
from erario.operators.totals import find_total_lines
from erario.schemas import DIM_CONTAS, DIM_MUNICIPIO, FATO_FISCAL

SHEETS = {
    "ideb": "anos_finais_2019;id_ibge;anos_iniciais_2021;anos_iniciais_2019\n4,5;1;6,25;-\n-;2;-;-\n",
    "matriculas": "id_ibge;ano;valor\n1;2019;120\n3;2020;7\n",
    "aprovacao": "ano;id_ibge;valor\n2019;1;98,5\n2022;4;-\n",
    "inse": "id_ibge;ano;valor\n",
}
SHEET_ROWS = {
    (1, 2019, 120, None, 4.5, 98.5, None),
    (1, 2021, None, 6.25, None, None, None),
    (3, 2020, 7, None, None, None, None),
}


def _totals_by_hand(lines):
    """Adds up the nearest open lines one by one."""
    found, waiting = set(), []
    for place, amount in reversed(lines):
        last, total = place, Decimal(0)
        for k, (value, end) in enumerate(waiting, 1):
            total += value
            if k > 1 and total == amount:
                found.add((place, k, end))
                last, waiting = end, waiting[k:]
                break
        waiting.insert(0, (amount, last))
    return found


def test_total_lines_equal_adding_up_one_by_one(spark):
    draw = random.Random(4)
    rows = [(request, place, draw.choice(["paid", None]), Decimal(draw.choice([-2, -1, 1, 1, 2, 3, 4, 6]))) for request in range(40) for place in range(60)]
    rows += [(99, 1, "x", Decimal(9)), (99, 2, "x", Decimal(5)), (99, 3, "x", Decimal(2)), (99, 4, "x", Decimal(3)), (99, 5, "x", Decimal(4)), (98, 1, "x", Decimal(7)), (98, 2, "x", Decimal(7))]
    draw.shuffle(rows)
    found = find_total_lines(spark.createDataFrame(rows, "request_id long, item_pos int, coluna string, amount decimal(38,2)")).collect()
    want = set()
    for request, stage in {(r[0], r[2]) for r in rows}:
        own = sorted((place, amount) for r, place, s, amount in rows if (r, s) == (request, stage))
        want |= {(request, stage, *total) for total in _totals_by_hand(own)}
    assert {(r["request_id"], r["coluna"], r["item_pos"], r["parts"], r["last_item_pos"]) for r in found} == want
    assert {w[2:] for w in want if w[0] == 99} == {(1, 2, 5), (2, 2, 4)}
    assert not any(w[0] == 98 for w in want)


def test_cube_keeps_missing_values_apart_from_subtotals(spark):
    so_far = "Até o Bimestre"
    facts = [(1, 1, 202301, "a", "x", so_far, Decimal(5)), (2, 1, 202302, "a", "x", so_far, Decimal(8)), (3, 2, 202301, None, "x", so_far, Decimal(1)), (4, 2, 202301, "educacao", "x", so_far, Decimal(9))]
    cities = [(1, "A", "SP", 100, None, None), (2, "B", "SP", 100, "Pequeno", None)]
    tables = [spark.createDataFrame(r, s) for r, s in ((facts, FATO_FISCAL), (cities, DIM_MUNICIPIO), ([("a", "Ensino", *[None] * 6)], DIM_CONTAS))]
    found = {(r["porte_municipio"], r["conta"], r["all_porte"], r["all_conta"]): (int(r["spend"]), r["municipalities"]) for r in spending_cube(*tables).where("all_uf and all_ano").collect()}
    assert found == {
        (None, "Ensino", False, False): (8, 1), ("Pequeno", None, False, False): (1, 1), (None, None, False, True): (8, 1), ("Pequeno", None, False, True): (1, 1),
        (None, "Ensino", True, False): (8, 1), (None, None, True, False): (1, 1), (None, None, True, True): (9, 2),
    }


def test_unusual_amounts_need_company(spark):
    cities = spark.createDataFrame([(i, "A", "SP", 10, "Pequeno", None) for i in range(9)], DIM_MUNICIPIO)
    amounts = [10, 11, 12, 13, 14, 900]
    facts = [(i, i, 202306, None, "x", "ATÉ O BIMESTRE", Decimal(a)) for i, a in enumerate(amounts)] + [(50 + i, i, 202306, "few", "x", "até o bimestre", Decimal(10 ** i)) for i in range(4)]
    found = unusual_amounts(spark.createDataFrame(facts, FATO_FISCAL), cities).collect()
    assert [(r["id_ibge"], r["cod_conta"], round(r["median"], 9), round(r["score"], 6)) for r in found] == [(5, None, 1.25, round((90 - 1.25) / 0.15, 6))]

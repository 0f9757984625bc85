"""Matching titles across retailers against a comparison of all pairs. Titles are made up for the test."""

import datetime as dt
import random
import re
import unicodedata

import pytest

from pricelens.operators import matching
from pricelens.schemas import STAGED

NOTICE = "Garantie 1 an, livraison rapide partout, paiement à la livraison, produit scellé, retour gratuit sous 7 jours"


def _words(name: str) -> set[str]:
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return set(re.findall("[a-z0-9]+", plain))


def _all_pairs(rows, similarity=0.7) -> dict:
    best = {}
    for a in rows:
        for b in rows:
            if a[2] is None or b[2] is None or a[2].split(".")[0] == b[2].split(".")[0]:
                continue
            one, other = _words(a[1]), _words(b[1])
            if one and other and len(one & other) / len(one | other) >= similarity:
                key, found = (a[0], b[2].split(".")[0]), (-len(one & other) / len(one | other), b[3], b[0])
                best[key] = min(best.get(key, found), found)
    return best


def _table(spark, rows):
    at = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(i, name, price, None, None, None, "MAD", "", source, at, None, None) for i, name, source, price in rows], STAGED)


@pytest.mark.parametrize("most", [4096, 8])
def test_price_gap_equals_a_comparison_of_all_pairs(spark, monkeypatch, most):
    # With few groups allowed, most titles take the way for long ones.
    monkeypatch.setattr(matching, "MOST_GROUPS", most)
    random.seed(11)
    sources = ["souk", "souk.example", "bazar.example", "voltia.example", None]
    rows = []
    for i in range(260):
        name = " ".join(random.choices("Télé Orbix A57 128 Go Vert Noir Edge X12 Pro 256 SSD".split(), k=random.randrange(1, 8)))
        if i % 4 == 0:
            name += f" {NOTICE}"
        if i % 9 == 0:
            name = unicodedata.normalize("NFD", name.upper())
        rows.append((f"{random.randrange(10 ** 9):09d}", name, random.choice(sources), float(random.randrange(1, 9))))
    rows += [("x1", "", "souk", 1.0), ("x2", "  !!", "voltia.example", 1.0), ("x3", " ".join(f"w{i}" for i in range(40)), "souk", 2.0),
             ("x4", " ".join(f"w{i}" for i in range(3, 44)), "bazar.example", 3.0)]
    found = {(row.product_id, row.other_retailer): row for row in matching.price_gap(_table(spark, rows)).collect()}
    expected = _all_pairs(rows)
    assert {key: (-row.share, row.other_price, row.other_product_id) for key, row in found.items()} == expected
    assert len(expected) > 100 and ("x3", "bazar") in expected
    assert all(row.gap == row.other_price - row.price and row.gap_pct == pytest.approx(100 * row.gap / row.price) for row in found.values())

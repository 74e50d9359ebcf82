"""Names one typing error apart, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from scrubline.plans.customer_links import duplicate_suspects


def _edits(name: str) -> set[str]:
    """All names that one added, left out, replaced or swapped letter makes of ``name``."""
    letters = "abc é"
    made = {name[:i] + name[i + 1 :] for i in range(len(name))}
    made |= {name[:i] + c + name[i:] for i in range(len(name) + 1) for c in letters}
    made |= {name[:i] + c + name[i + 1 :] for i in range(len(name)) for c in letters}
    return made | {name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in range(len(name) - 1)}


def test_customers_match_if_one_error_apart(spark):
    rng = random.Random(4)
    # Made-up names from few letters, so that many are alike.
    names = ["".join(rng.choices("abc", k=rng.randint(1, 3))) + " " + "".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(120)]
    day = dt.datetime(2025, 1, 1)
    rows = [(i, n, 1, i, day) for i, n in enumerate(names)]
    folded = dict(enumerate(names))
    rows += [(500, "ÁB  Ca\t", 1, 500, day), (501, "áb ca", 1, 501, day), (502, "old name", 1, 502, day), (502, "new one", 2, 1, day), (502, "single", 3, 1, day)]
    rows += [(None, "ab ca", 1, 600, day), (503, None, 1, 503, day), (504, "alone", 1, 504, day), (505, "long " * 80 + "a", 1, 505, day), (506, "long " * 80 + "b", 1, 506, day)]
    folded |= {500: "ab ca", 501: "ab ca", 502: "new one", 505: "long " * 80 + "a", 506: "long " * 80 + "b"}
    expected = set()
    for i, name in folded.items():
        near = _edits(name) | {name}
        others = [j for j, other in folded.items() if j != i and other in near]
        if others:
            expected.add((i, name, len(others), min(others)))
    found = duplicate_suspects(spark.createDataFrame(rows, "customer_id long, customer_name string, load_id long, line_no int, loaded_at timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == expected

"""Token counts against the lists of tokens that the files were written from."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from scrubline.llm.token_counts import count_tokens


@pytest.mark.parametrize("dtype,block", [("uint16", 7), ("uint16", 1), ("<u4", 64), ("uint16", 1 << 20)])
def test_round_trip(spark, dtype, block):
    rng = np.random.default_rng(2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = []
    for name in range(4):
        lengths = rng.integers(0, 30, 40) if name else np.array([0, 0, 500, 0])
        tokens = []
        for i, n in enumerate(lengths):
            expected.append((name, len(tokens), int(n), True))
            tokens += [*rng.integers(1, 60_000, n), 0]
        if name == 2:
            expected.append((name, len(tokens), 5, False))
            tokens += [1] * 5
        np.array(tokens, dtype).tofile(f"{folder}/{name}")
    np.array([3] * 20, dtype).tofile(f"{folder}/4")
    open(f"{folder}/5", "w").close()
    expected.append((4, 0, 20, False))
    rows = count_tokens(spark, f"file:{folder}", 0, dtype, block).collect()
    assert sorted((int(r["file"][-1]), r["begin"], r["n_tokens"], r["ended"]) for r in rows) == sorted(expected)


def test_file_that_ends_within_a_token(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/x", "wb") as f:
        f.write(b"abc")
    with pytest.raises(ValueError, match="whole number"):
        count_tokens(spark, f"file:{folder}", 0)

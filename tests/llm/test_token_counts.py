"""Token counts of flat files against a plain scan, with blocks smaller than documents."""

from __future__ import annotations

import numpy as np

from labaudit.llm.token_counts import count_tokens


def test_counts_across_block_boundaries(spark, tmp_path):
    rng = np.random.default_rng(1)
    want = {}
    for name, closed in (("a", True), ("b", False)):
        lengths = [0, 3, 50, 0, 7, int(rng.integers(1, 30))]
        tokens = np.concatenate([np.append(rng.integers(1, 60000, n), 0) for n in lengths]).astype("<u2")
        (tokens if closed else tokens[:-1]).tofile(tmp_path / name)
        want[name] = lengths
    (tmp_path / "c").write_bytes(b"")
    rows = count_tokens(spark, str(tmp_path), separator=0, block_tokens=8).orderBy("path", "document").collect()
    got = {}
    for r in rows:
        got.setdefault(r.path[-1], []).append(r.n_tokens)
    assert got == want

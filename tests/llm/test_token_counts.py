from __future__ import annotations

import random

import numpy as np
import pytest

from ledgercheck.llm.token_counts import count_tokens


@pytest.mark.parametrize("width", [2, 4])
def test_counts_match_a_split(spark, tmp_path, width):
    draws = random.Random(width)
    want = []
    for name in ("a", "b", "c"):
        lengths = [draws.choice((0, 1, 5, 300)) for _ in range(40)]
        # 513 and 2 share bytes across token borders: 01 02 | 00 ...
        tokens = [t for n in lengths for t in [*draws.choices((513, 256, 7), k=n), 2]]
        at = np.cumsum([0, *(n + 1 for n in lengths)])
        want += [(name, k, int(at[k]), n, True) for k, n in enumerate(lengths)]
        if name == "b":
            tokens += [7, 7]
            want.append((name, 40, int(at[-1]), 2, False))
        (tmp_path / f"{name}.bin").write_bytes(np.array(tokens, f"<u{width}").tobytes() + b"\x02" * (name == "c"))
    (tmp_path / "empty.bin").write_bytes(b"")
    for block in (3, 64, 1 << 20):
        rows = count_tokens(spark, str(tmp_path), 2, width, block).collect()
        assert sorted((r.file[-5], *r[1:]) for r in rows) == sorted(want)

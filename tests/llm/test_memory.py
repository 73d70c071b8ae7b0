import re

import numpy as np
import pytest

from payforge.llm.memory import releasing


def _held_mb() -> float:
    with open("/proc/self/smaps_rollup") as f:
        return int(re.search(r"\nPss_Anon:\s+(\d+)", f.read())[1]) / 1024


def test_freed_memory_goes_back_to_the_system():
    @releasing
    def work() -> np.ndarray:
        kept = []
        many = [np.ones(10_000) for _ in range(2_000)]  # 160 MB in small parts, which the process keeps when they are freed
        kept.append(np.ones(10_000))
        del many
        return kept[0]

    before = _held_mb()
    assert work().sum() == 10_000
    assert _held_mb() - before < 40

    @releasing
    def fails():
        raise ValueError("as made")

    with pytest.raises(ValueError, match="as made"):
        fails()

"""The longest stretch in which two aligned sequences agree often enough."""

from __future__ import annotations

import numpy as np


def longest_agreement(equal: np.ndarray, cost: int, least: int) -> tuple[int, int]:
    """Begin and end of the longest stretch with at most one different item for every ``cost`` equal ones.

    Different items at its ends are then left out as long as ``least`` items remain.
    """
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -cost))])
    highest = np.maximum.accumulate(total[::-1])
    ends = len(equal) - np.searchsorted(highest, total)
    begin = int((ends - np.arange(len(total))).argmax())
    end = int(ends[begin])
    while end - begin > least and not equal[end - 1]:
        end -= 1
    while end - begin > least and not equal[begin]:
        begin += 1
    return begin, end

import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from kerbline.storage import workspace
from tests.support import frame


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & (2**64 - 1)).bit_count()


def find_similar_pairs(lines: list[str], percent: int) -> list[tuple[str, str]]:
    """Return all line pairs within the edit distance threshold. An edit changes at most two bigrams, which prunes most pairs."""
    lines, pairs = sorted(lines, key=len), []
    lengths = np.array(list(map(len, lines)))
    bigrams = np.zeros((len(lines), 1024), np.int32)
    for i, line in enumerate(lines):
        np.add.at(
            bigrams[i], [(31 * ord(a) + ord(b)) % 1024 for a, b in pairwise(line)], 1
        )
    for i, a in enumerate(lines):
        max_edits = len(a) * (100 - percent) // 100
        start = np.searchsorted(lengths, len(a) - max_edits)
        missing_bigrams = np.maximum(bigrams[i] - bigrams[start:i], 0).sum(axis=1)
        for b in (
            lines[start + offset]
            for offset in np.flatnonzero(missing_bigrams <= 2 * max_edits)
        ):
            if edit_distance(a, b) <= max_edits:
                pairs.append((a, b))
    return pairs


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    match_masks = Counter()
    all_ones = (1 << len(a)) - 1
    for i, char in enumerate(a):
        match_masks[char] |= 1 << i
    vert_pos, vert_neg = all_ones, 0
    for char in b:
        diag_zero = (
            (((match_masks[char] & vert_pos) + vert_pos) ^ vert_pos)
            | match_masks[char]
            | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def test_shuffle_cleanup_config_is_restored_after_failure(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(KeyError), workspace.prompt_shuffle_cleanup(spark):
        assert spark.conf.get(config_key) == "true"
        raise KeyError
    assert spark.conf.get(config_key) == "false"

"""Order statistics of a multiset that changes over time, without listing it at every point in time.

``weighted_rank_sums`` takes changes (so many copies of a value come or go) and
gives n, sum(x) and sum(i * x_i), values ascending and i from 1, after every day with changes.
A change shifts the ranks of all greater values, so it needs the count of
smaller values and the sum of greater ones at that moment. Both come from
merging halves of the change list, in n log n steps for all changes together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Values are summed as integers of so many bits, cut into parts, so that sums stay exact however much comes and goes.
BITS = 60


def smaller_before(ranks: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """For each entry the sums of ``amounts`` (one row a column) over earlier entries of smaller rank."""
    out = np.zeros_like(amounts)
    at, width = np.arange(len(ranks)), 1
    while width < len(ranks):
        later = (at // width) % 2 == 1
        # Within two neighbouring stretches by rank; of equal ranks the later ones first, so that they don't count.
        order = np.lexsort((~later, ranks, at // (2 * width)))
        sums = np.cumsum(np.where(later[order], 0, amounts[:, order]), axis=1)
        start = (at // (2 * width)) * 2 * width  # a stretch begins where its first entry stood
        before = np.concatenate([np.zeros((len(amounts), 1), np.int64), sums], axis=1)
        out[:, order] += np.where(later[order], sums - before[:, start], 0)
        width *= 2
    return out


def weighted_rank_sums(days: np.ndarray, values: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    """``day``, ``n``, ``sum_x`` and ``sum_ix`` after each day, for changes of ``copies`` (negative ones leave).

    Values are positive and within a factor of about a thousand. A (day, value) occurs once.
    """
    order = np.lexsort((values, days))
    days, values, copies = days[order], values[order], copies[order].astype(np.int64)
    distinct, ranks = np.unique(values, return_inverse=True)
    most = int(np.cumsum(copies).max())
    part = max(1, min(20, 62 - 2 * most.bit_length()))  # sums of ranks grow with the square of what is held at once
    exponent = int(np.frexp(distinct[-1])[1]) - BITS
    whole = np.rint(np.ldexp(values, -exponent)).astype(np.int64)
    parts = np.stack([(whole >> at) & ((1 << part) - 1) for at in range(0, BITS + 1, part)])
    amounts = np.concatenate([copies[None, :], copies * parts])
    smaller = smaller_before(ranks, amounts)
    before = np.cumsum(amounts, axis=1) - amounts
    by_value = np.argsort(ranks, kind="stable")  # earlier entries of the same value
    equal = np.zeros_like(amounts)
    sums = np.cumsum(amounts[:, by_value], axis=1) - amounts[:, by_value]
    first = np.searchsorted(ranks[by_value], ranks[by_value])
    equal[:, by_value] = sums - sums[:, first]
    greater = before - smaller - equal
    held = equal[0]
    own_ranks = copies * smaller[0] + ((held + copies) * (held + copies + 1) - held * (held + 1)) // 2
    sum_x = np.cumsum(amounts[1:], axis=1)
    sum_ix = np.cumsum(parts * own_ranks + copies * greater[1:], axis=1)
    last = np.flatnonzero(np.append(days[1:] != days[:-1], True))
    scale = lambda sums: sum(np.ldexp(row[last].astype(float), exponent + part * p) for p, row in enumerate(sums))
    return pd.DataFrame({"day": days[last], "n": np.cumsum(copies)[last].astype(float), "sum_x": scale(sum_x), "sum_ix": scale(sum_ix)})

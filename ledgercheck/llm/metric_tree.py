"""Trees of balls over points, built middle-out from anchors.

About as many anchors as the square root of the points are set, each on the
point farthest from its own anchor so far. An anchor's points form a ball, which
is divided again in the same way, and close balls are joined pair by pair up to
the root. Every ball caches the sum of its points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF = 24


def _away(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(-1))


def anchors(points: np.ndarray) -> np.ndarray:
    """The number of the anchor that each point belongs to, its nearest one."""
    owner, chosen = np.zeros(len(points), np.int64), [0]
    away = _away(points, points[0])
    while len(chosen) ** 2 < len(points):
        farthest = int(away.argmax())
        if away[farthest] == 0:
            break
        apart = _away(points[chosen], points[farthest])
        # A point within half the way from its anchor to the new one stays where it is.
        open_ = np.flatnonzero(away > apart[owner] / 2)
        new = _away(points[open_], points[farthest])
        won = new < away[open_]
        owner[open_[won]], away[open_[won]] = len(chosen), new[won]
        chosen.append(farthest)
    return owner


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree over ``points`` (whole numbers): their order in it, and its balls from the root on.

    Each ball holds the points ``low`` to ``high`` of that order. ``left`` and
    ``right`` are the numbers of its halves, -1 for a ball without any.
    """
    exact, points = points.astype(np.int64), points.astype(float)

    def ball(members: np.ndarray, halves: tuple = ()) -> tuple:
        centre = points[members].mean(0)
        return members, centre, _away(points[members], centre).max(), halves

    def divide(members: np.ndarray) -> tuple:
        if len(members) <= LEAF or not (owner := anchors(points[members])).any():
            return ball(members)
        balls = [divide(members[owner == k]) for k in range(owner.max() + 1)]
        while len(balls) > 1:
            centres, radii = np.array([b[1] for b in balls]), np.array([b[2] for b in balls])
            width = _away(centres[:, None], centres) + radii[:, None] + radii
            np.fill_diagonal(width, np.inf)
            a, b = sorted(divmod(int(width.argmin()), len(balls)))
            right, left = balls.pop(b), balls.pop(a)
            balls.append(ball(np.r_[left[0], right[0]], (left, right)))
        return balls[0]

    order, rows = [], []

    def place(node: tuple) -> int:
        members, centre, radius, halves = node
        number, low = len(rows), sum(map(len, order))
        rows.append(None)
        left, right = [place(h) for h in halves] or (-1, -1)
        if not halves:
            order.append(members)
        rows[number] = (low, low + len(members), left, right, radius, exact[members].sum(0), centre)
        return number

    place(divide(np.arange(len(points))))
    return np.concatenate(order), np.array(rows, _ball_type(points.shape[1]))


def _ball_type(width: int) -> np.dtype:
    return np.dtype([("low", "<i4"), ("high", "<i4"), ("left", "<i4"), ("right", "<i4"), ("radius", "<f8"), ("sum", "<i8", (width,)), ("centre", "<f8", (width,))])


def packed(order: np.ndarray, balls: np.ndarray) -> bytes:
    """A tree as bytes: the number of points, their order, the balls."""
    return np.r_[len(order), order].astype("<i4").tobytes() + balls.tobytes()


def unpacked(tree: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(tree, "<i4", 1)[0])
    return np.frombuffer(tree, "<i4", n, 4), np.frombuffer(tree, _ball_type(width), offset=4 + 4 * n)


def owners(balls: np.ndarray, order: np.ndarray, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple]:
    """Balls that cover all points, each with its nearest entry or, by point, entries.

    A ball takes over the candidates of the ball around it. Those that cannot be
    nearest to any of its points go; if one is left, it owns the whole ball.
    """
    exact = entries.astype(float)
    waiting = [(0, np.arange(len(entries)))]
    while waiting:
        number, held = waiting.pop()
        ball = balls[number]
        away = _away(exact[held], ball["centre"])
        nearest = away.min()
        # The last term covers rounding, so that equally near entries all stay.
        held = held[away <= nearest + 2 * ball["radius"] + 1e-6 * (1 + nearest)]
        if len(held) == 1:
            yield ball, held[0]
        elif ball["left"] < 0:
            inside = points[order[ball["low"] : ball["high"]]]
            yield ball, held[((inside[:, None] - entries[held]) ** 2).sum(-1).argmin(1)]
        else:
            waiting += [(ball["left"], held), (ball["right"], held)]

"""Edit distance of two strings up to a small bound."""

from __future__ import annotations


def within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn one string into the other.

    Only the band of the distance table that such a path can touch is kept, as differences between
    neighbouring cells in the bits of two integers; one column of the table takes a few integer operations.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if a == b:
        return True
    lo, hi_a, hi_b = 0, len(a), len(b)
    while lo < min(hi_a, hi_b) and a[lo] == b[lo]:
        lo += 1
    while hi_a > lo and hi_b > lo and a[hi_a - 1] == b[hi_b - 1]:
        hi_a, hi_b = hi_a - 1, hi_b - 1
    a, b = a[lo:hi_a], b[lo:hi_b]
    if not a or not b:
        return len(a) + len(b) <= most
    # Bit i of a column stands for row (column - most + i); the band moves down one row with each column.
    width = 2 * most + 1
    full, last = (1 << width) - 1, 1 << (width - 1)
    up, down = full & ~((1 << most) - 1), 0   # rows above the table are level, the first column climbs by one
    distance = most                           # in the band's lowest row
    rows = [None] * most + list(a) + [None] * width
    for column, letter in enumerate(b):
        same = 0
        for i in range(width):
            if rows[column + i] == letter:
                same |= 1 << i
        level = ((((same & up) + up) ^ up) | same | down) & full  # no step along the diagonal
        right_up, right_down = down | (full & ~(level | up)), level & up
        distance += not level & last
        if distance > 3 * most:               # no row of the band can come back under the bound
            return False
        level >>= 1
        up, down = right_down | (full & ~(level | right_up)), level & right_up
    # From the lowest row of the last column up to the row where ``a`` ends.
    for i in range(width - 2, len(a) - len(b) + most - 1, -1):
        distance += (down >> i & 1) - (up >> i & 1)
    return distance <= most

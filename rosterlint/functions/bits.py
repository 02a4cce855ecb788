"""Pack boolean values into a bitmask, which is cheaper to group by, shuffle and compare."""

from collections.abc import Iterable


def pack_bits(conditions: Iterable[str]) -> str:
    """Return SQL for a bitmask with bit n set when SQL condition n is true (max 63 conditions)."""
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    return f"({' + '.join(bit_exprs)})"


def unpack_bits(bitmask: str, names: Iterable[str]) -> dict[str, str]:
    """Map each name to a SQL predicate that tests its bit. `names` must be in packing order."""
    return {name: f"getbit({bitmask}, {bit}) = 1" for bit, name in enumerate(names)}

"""Simple, unoptimised pure-Python reference implementations to test the library against."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from datetime import date
from decimal import Decimal


def amount(price: str | None) -> Decimal | None:
    text = re.sub("[$,]", "", price or "")
    return Decimal(text) if re.fullmatch("[0-9]{1,9}([.][0-9]{1,2})?", text) else None


def parse_integer_price(price: str) -> int | None:
    text = price.replace("$", "").strip("".join(map(chr, range(33))))
    if not re.fullmatch("[+-]?([0-9]+|[0-9]*[.][0-9]*)", text):
        return None
    number = int(text.split(".")[0].rstrip("+-") or 0)
    return number if -(2**31) <= number < 2**31 else None


def parse_date(text: str | None) -> date | None:
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def find_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components: dict[Hashable, set] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }

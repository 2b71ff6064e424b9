"""Compare key sets to determine which shuffles and sorts they can share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Protocol, TypeVar

Keys = tuple[str, ...]


class HasKeys(Protocol):
    """An object with key columns, such as a feature or a lookup table."""

    keys: Sequence[str]


Keyed = TypeVar("Keyed", bound=HasKeys)


def group_by_key_set(items: Iterable[Keyed]) -> dict[Keys, list[Keyed]]:
    """Group items by their key columns, ignoring column order."""
    groups: dict[frozenset[str], list[Keyed]] = {}
    for item in items:
        groups.setdefault(frozenset(item.keys), []).append(item)
    return {tuple(group[0].keys): group for group in groups.values()}


def filter_by_keys(items: Iterable[Keyed], keys: Sequence[str]) -> list[Keyed]:
    """Return the items that have exactly these keys, in any order."""
    return [item for item in items if set(item.keys) == set(keys)]


def filter_by_partition_keys(
    items: Iterable[Keyed], anchor: Sequence[str]
) -> list[Keyed]:
    """Return the items whose keys include the partition keys `anchor` and can therefore share that shuffle."""
    return [item for item in items if set(item.keys) >= set(anchor)]


def most_common_keys(key_sets: Iterable[Sequence[str]], min_key_sets: int = 2) -> Keys:
    """Return the columns shared by all key sets that contain the most frequent key.

    The result is empty if fewer than `min_key_sets` contain that key.
    """
    key_sets = list(key_sets)
    key_counts = Counter(key for keys in key_sets for key in keys)
    top_key = max(key_counts, key=key_counts.get, default=None)
    overlapping = [keys for keys in key_sets if top_key in keys]
    if len(overlapping) < min_key_sets:
        return ()
    return tuple(
        key for key in overlapping[0] if all(key in keys for keys in overlapping)
    )


def sort_finest_first(
    anchor: Sequence[str], key_sets: Iterable[Sequence[str]]
) -> list[Keys]:
    """Order each key set after its supersets, with its columns as a prefix of theirs where possible.

    Rows sorted by (ip, app, os) are also sorted by (ip, app) and (ip), so those sorts can be skipped.
    """
    pending = {frozenset(keys): keys for keys in sorted(key_sets, key=len)}
    ordered = []

    def visit(columns: Keys) -> None:
        is_requested = pending.pop(frozenset(columns), None) is not None
        while superset := next(
            (keys for key_set, keys in pending.items() if key_set > set(columns)), None
        ):
            visit(tuple(dict.fromkeys((*columns, *superset))))
        if is_requested:
            ordered.append(columns)

    visit(tuple(anchor))
    return ordered

"""Brute-force reference implementations used to verify the Spark code."""

import unicodedata
from collections import defaultdict
from itertools import accumulate, pairwise


def tidy(text):
    return " ".join((text or "").split())


def fold(text):
    return tidy(text).lower()


def loose(text):
    decomposed = unicodedata.normalize("NFD", fold(text))
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


def composed(row):
    name_contains_winery = fold(row["winery_name"]) in fold(row["name"])
    columns = ["name"] if name_contains_winery else ["winery_name", "name"]
    return tidy(" ".join(row[column] or "" for column in columns)) or None


def split_outside_brackets(text):
    """Split on commas outside parentheses, i.e. where the nesting depth is at its running minimum."""
    text = text or ""
    depths = list(
        accumulate(((char == "(") - (char == ")") for char in text), initial=0)
    )
    min_depths = list(accumulate(depths, min))
    split_indices = [
        i for i, char in enumerate(text) if char == "," and depths[i] == min_depths[i]
    ]
    parts = (
        text[start + 1 : end].strip()
        for start, end in pairwise([-1, *split_indices, len(text)])
    )
    return [part for part in parts if part]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for col, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[col] + (left_char != right_char),
                    prev_costs[col + 1] + 1,
                    costs[col] + 1,
                )
            )
    return costs[-1]


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups

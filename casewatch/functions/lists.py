"""Ordered list aggregation for small (top-N or otherwise bounded) groups."""


def collect_ordered_list(item: str, order_by: str, where: str = "true") -> str:
    """Collect items in ascending `order_by` order (one or more expressions); empty, never null, if no rows match."""
    entries = f"collect_list(struct(struct({order_by}) AS sort_key, {item} AS item)) FILTER (WHERE {where})"
    return f"transform(sort_array({entries}), entry -> entry.item)"

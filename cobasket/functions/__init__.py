"""Column expressions used by the operators: itemsets, text fields, thresholds."""

from cobasket.functions.itemsets import (
    canonical_itemset, contains_itemset, format_itemset, format_level,
    itemset_overlap, itemset_prefix, itemset_size, itemset_union,
    last_code_point, split_fields,
)
from cobasket.functions.thresholds import (
    ceil_div, equal_threshold, floor_threshold, proportional_threshold,
    relative_support,
)

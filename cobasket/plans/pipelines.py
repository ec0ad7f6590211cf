"""Mining pipelines over any table of (user, item) interaction rows.

``mine_items_by_user`` finds sets of items shared by at least ``s`` users
(baskets keyed by user), ``mine_users_by_item`` sets of users sharing at
least ``s`` items (baskets keyed by item), and ``mine_active_users`` the
first over users with more than ``t`` distinct items.  Each returns the
counted frequent sets and, when asked, the two-section report lines with
SON candidates over ``chunks`` chunks of the basket key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cobasket.operators import report as report_ops
from cobasket.operators.baskets import filter_basket_size, orient_pairs
from cobasket.operators.mining import level_wise
from cobasket.operators.son import son_candidates


def _mine(pairs: DataFrame, s: int, with_report: bool, policy: str, chunks: int):
    if s < 1:
        raise ValueError("support must be at least 1")
    frequent = level_wise(pairs, s)
    if not with_report:
        return frequent
    candidates = son_candidates(pairs, s, n=chunks, policy=policy)
    return frequent, report_ops.report_lines(candidates, frequent)


def mine_items_by_user(df: DataFrame, s: int, user: str = "user_id", item: str = "business_id",
                       with_report: bool = False, chunks: int = 2):
    """Case 1: sets of items reviewed together by at least ``s`` users."""
    return _mine(orient_pairs(df, user, item), s, with_report, "equal", chunks)


def mine_users_by_item(df: DataFrame, s: int, user: str = "user_id", item: str = "business_id",
                       with_report: bool = False, chunks: int = 2):
    """Case 2: sets of users who share at least ``s`` items."""
    return _mine(orient_pairs(df, item, user), s, with_report, "equal", chunks)


def mine_active_users(df: DataFrame, t: int, s: int, user: str = "user_id",
                      item: str = "business_id", with_report: bool = False, chunks: int = 2):
    """Case 1 over users with strictly more than ``t`` distinct items (proportional candidates)."""
    pairs = filter_basket_size(orient_pairs(df, user, item), t)
    return _mine(pairs, s, with_report, "proportional", chunks)

"""Who may see which calls, and the optional filters users put on a call view.

`Filters` is the parameter object of every dashboard view; `Scope` is the row-level
security of one user. Both turn into one Column predicate, so Catalyst pushes the date,
branch and staff conditions into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import ilike_any
from switchyard.operators.calls import live
from switchyard.sources.layout import month_bounds

# Roles that see every branch.
ALL_BRANCH_ROLES = ["superadmin", "executive", "viewer"]

# Columns a free-text search looks into.
SEARCH_COLUMNS = ["raw_user_name", "calling_tn", "called_tn", "caller_id_name", "local_call_id", "remote_call_id"]

DIRECTIONS = ("Inbound", "Outbound")


@dataclass(frozen=True)
class Filters:
    """Optional conditions on live calls; None, '' and 0 add no condition."""

    branch_id: int | None = None
    dm_id: int | None = None
    staff_id: int | None = None
    date: date | str | None = None
    start: date | str | None = None
    end: date | str | None = None
    direction: str | None = None
    outcome: str | None = None
    mapping: str | None = None
    search: str | None = None
    page: int = 1
    page_size: int = 50

    def __post_init__(self):
        if self.direction and self.direction != "all" and self.direction not in DIRECTIONS:
            raise ValueError(f"direction must be one of {DIRECTIONS} or 'all', not {self.direction!r}")
        object.__setattr__(self, "page", max(1, int(self.page or 1)))
        object.__setattr__(self, "page_size", min(200, max(10, int(self.page_size or 50))))

    def predicate(self, with_direction: bool = True) -> Column:
        cond = F.lit(True)
        for name in ("branch_id", "dm_id", "staff_id"):
            value = getattr(self, name)
            if value:
                cond = cond & (F.col(name) == F.lit(int(value)))
        if self.date:
            cond = cond & (F.col("call_date") == F.lit(self.date).cast("date"))
        if self.start:
            cond = cond & (F.col("call_date") >= F.lit(self.start).cast("date"))
        if self.end:
            cond = cond & (F.col("call_date") <= F.lit(self.end).cast("date"))
        if with_direction and self.direction and self.direction != "all":
            cond = cond & (F.col("direction") == F.lit(self.direction))
        if self.outcome == "answered":
            cond = cond & (F.col("answered") == F.lit(True))
        elif self.outcome == "missed":
            cond = cond & (F.col("direction") == "Inbound") & (F.col("answered") == F.lit(False))
        elif self.outcome == "noresp":
            cond = cond & (F.col("direction") == "Outbound") & (F.col("answered") == F.lit(False))
        if self.mapping == "nodistrict":
            cond = cond & F.col("branch_id").isNull()
        elif self.mapping == "nostaff":
            cond = cond & F.col("staff_id").isNull()
        elif self.mapping == "unmapped":
            cond = cond & (F.col("branch_id").isNull() | F.col("staff_id").isNull())
        if self.search:
            cond = cond & ilike_any(SEARCH_COLUMNS, self.search)
        return cond


@dataclass(frozen=True)
class Scope:
    """Row-level security of one user: all branches, a branch list, or one staff member."""

    role: str = "superadmin"
    staff_id: int | None = None
    allowed_branches: tuple[int, ...] = field(default_factory=tuple)
    all_branches: bool = True

    @staticmethod
    def everything() -> "Scope":
        return Scope()

    @staticmethod
    def branches(ids) -> "Scope":
        return Scope(role="district_manager", allowed_branches=tuple(int(i) for i in ids), all_branches=False)

    @staticmethod
    def staff(staff_id: int | None) -> "Scope":
        return Scope(role="staff", staff_id=staff_id, all_branches=False)

    def predicate(self) -> Column:
        if self.role == "staff":
            return F.col("staff_id") == F.lit(int(self.staff_id)) if self.staff_id else F.lit(False)
        if self.all_branches:
            return F.lit(True)
        if not self.allowed_branches:
            return F.lit(False)
        return F.coalesce(F.col("branch_id").isin(*self.allowed_branches), F.lit(False))


def scoped(cdr: DataFrame, scope: Scope | None = None, filters: Filters | None = None,
           with_direction: bool = True) -> DataFrame:
    """Live calls visible to `scope` that pass `filters`."""
    out = live(cdr)
    if scope is not None:
        out = out.filter(scope.predicate())
    if filters is not None:
        out = out.filter(filters.predicate(with_direction))
        # On a store laid out by month, the same date bounds prune whole partitions.
        out = out.filter(month_bounds(out, filters.date, filters.start, filters.end))
    return out

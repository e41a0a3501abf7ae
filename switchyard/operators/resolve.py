"""Resolving raw agent names and phone numbers to staff members and branches.

Every lookup is an equi-join against a small table derived from the roster: one row per
normalised name, per normalised alias, or per (suffix length, extension suffix), each
holding the lowest matching staff id. The roster is a dimension, so these tables are
bounded by the number of staff (at most five suffix rows per member) and are broadcast
after a size check; the calls never shuffle for resolution.

Branch names found *inside* another text (hunt-group names, numbered seats) are equi-joined
too: each distinct name is cut into its substrings of the lengths that branch names have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import digits, norm, norm_compact
from switchyard.functions.upload_fields import HUNT_NAME_PATTERN, POSITION_WORDS, is_system_user, last_digits
from switchyard.operators.joins import bounded, lookup_join
from switchyard.operators.shape import attach_scalar

# Extension suffix lengths tried, longest first.
SUFFIX_LENGTHS = [7, 6, 5, 4, 3]

# Name of the staff member hunt-group seats roll up to, and of the fallback branch (normalised).
HUNT_STAFF_NAME = "hunt group"
HUNT_BRANCH_KEY = "hunt"

# Shortest branch key that may be matched inside another name.
MIN_BRANCH_KEY = 3


def active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("active") == F.lit(True))


def name_keys(staff: DataFrame) -> DataFrame:
    """norm(name) → lowest active staff id."""
    return (active(staff).select(norm(F.col("name")).alias("_name_key"), "id")
            .filter(F.col("_name_key") != "").groupBy("_name_key").agg(F.min("id").alias("_by_name")))


def alias_keys(staff: DataFrame) -> DataFrame:
    """norm(alias) → lowest active staff id having that alias."""
    exploded = active(staff).select("id", F.explode(F.coalesce(F.col("cdr_aliases"),
                                                                F.array().cast("array<string>"))).alias("a"))
    return (exploded.select(norm(F.col("a")).alias("_name_key"), "id").filter(F.col("_name_key") != "")
            .groupBy("_name_key").agg(F.min("id").alias("_by_alias")))


def suffix_keys(staff: DataFrame) -> DataFrame:
    """(length L, last L digits of the extension) → lowest active staff id, L in 3..7."""
    d = digits(F.col("extension"))
    rows = active(staff).select("id", d.alias("d")).filter(F.length("d") >= 3)
    exploded = rows.select("id", "d", F.explode(F.sequence(F.lit(3), F.least(F.lit(7), F.length("d")))).alias("L"))
    return (exploded.select("L", F.expr("substring(d, -L, L)").alias("suffix"), "id")
            .groupBy("L", "suffix").agg(F.min("id").alias("sid")))


def with_suffix_match(df: DataFrame, tn: Column, out: str, suffixes: DataFrame, hint=None) -> DataFrame:
    """Add `out` (staff id) and `out`_len: the longest extension suffix (7 down to 3 digits)
    of the number that some active staff extension ends with; lowest id at that length.

    `hint` marks the suffix table for broadcast (default: after counting it)."""
    d = digits(tn)
    base = df.withColumn(f"{out}_digits", d)
    small = (hint or bounded)(suffixes)
    picks = []
    for L in SUFFIX_LENGTHS:
        col = f"{out}_s{L}"
        side = small.filter(F.col("L") == L).select(F.col("suffix").alias(f"{col}_k"), F.col("sid").alias(col))
        key = F.when(F.length(f"{out}_digits") >= L, F.substring(f"{out}_digits", -L, L))
        base = base.withColumn(f"{col}_k", key).join(side, f"{col}_k", "left").drop(f"{col}_k")
        picks.append((L, col))
    staff_id = F.coalesce(*[F.col(c) for _, c in picks])
    length = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(L)) for L, c in picks])
    return base.withColumn(out, staff_id).withColumn(f"{out}_len", length).drop(
        f"{out}_digits", *[c for _, c in picks])


def with_name_match(df: DataFrame, name: Column, names: DataFrame, aliases: DataFrame, hint=None) -> DataFrame:
    """Add _by_name and _by_alias staff ids for a raw name (case and spacing ignored).

    `hint` marks the name table for broadcast (default: after counting it); alias lists
    can grow without bound, so the alias table is always counted."""
    keyed = df.withColumn("_name_key", norm(name))
    keyed = keyed.join((hint or bounded)(names), "_name_key", "left")
    keyed = lookup_join(keyed, aliases, "_name_key", "left")
    return keyed.drop("_name_key")


def hunt_targets(staff: DataFrame, branches: DataFrame) -> DataFrame:
    """One row: the 'Hunt Group' staff id and the 'Hunt' branch (id, dm_id), each maybe null."""
    hg = active(staff).filter(norm(F.col("name")) == HUNT_STAFF_NAME).agg(F.min("id").alias("hunt_staff_id"))
    hb = active(branches).filter(norm_compact(F.col("name")) == HUNT_BRANCH_KEY).agg(
        F.min_by(F.struct(F.col("id").alias("hunt_branch_id"), F.col("dm_id").alias("hunt_branch_dm")),
                 F.col("id")).alias("hb"))
    return attach_scalar(hg, hb.select("hb.*"))


def is_hunt_name(name: Column) -> Column:
    trimmed = F.regexp_replace(F.coalesce(name, F.lit("")), r"(?U)^\s+|\s+$", "")
    return trimmed.rlike(HUNT_NAME_PATTERN)


def branch_keys(branches: DataFrame) -> DataFrame:
    """Active branches with their compact name key (norm, no spaces), keys of 3+ characters."""
    return active(branches).select(F.col("id").alias("b_id"), F.col("name").alias("b_name"),
                                   F.col("dm_id").alias("b_dm"), norm_compact(F.col("name")).alias("b_key")).filter(
        F.length("b_key") >= MIN_BRANCH_KEY)


def contained_branch(names: DataFrame, name_col: str, branches: DataFrame, hint=None) -> DataFrame:
    """For each distinct name: the lowest-id active branch whose key occurs in the name.

    Output: name_col, b_id, b_name, b_dm (only names with a match).
    """
    distinct = names.select(name_col).distinct().withColumn("_compact", norm_compact(F.col(name_col)))
    keys = branch_keys(branches)
    lengths = keys.agg(F.collect_set(F.length("b_key")).alias("_lengths"))
    parts = F.expr("""array_distinct(flatten(transform(filter(_lengths, n -> n <= length(_compact)),
        n -> transform(sequence(1, length(_compact) - n + 1), s -> substring(_compact, s, n)))))""")
    pieces = attach_scalar(distinct, lengths).select(name_col, F.explode(parts).alias("b_key"))
    hits = pieces.join((hint or bounded)(keys), "b_key")
    return hits.groupBy(name_col).agg(F.min_by(F.struct("b_id", "b_name", "b_dm"), F.col("b_id")).alias("b")).select(
        name_col, "b.*")


def agents_of_branches(staff: DataFrame) -> DataFrame:
    """Active staff of a branch with a 5-digit extension and a name other than 'main'."""
    return active(staff).filter(
        F.col("extension").rlike(r"^[0-9]{5}$")
        & (F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")) != "main")
        & F.col("branch_id").isNotNull())


def modal_prefixes(staff: DataFrame, branches: DataFrame) -> DataFrame:
    """Per active branch: the most common 4-digit prefix of its agents' 5-digit extensions.

    Ties go to the prefix of the lowest-id agent. Columns: branch_id, prefix, prefix_count,
    agents.
    """
    agents = agents_of_branches(staff).join(active(branches).select(F.col("id").alias("branch_id")), "branch_id", "left_semi")
    per_prefix = agents.groupBy("branch_id", F.substring("extension", 1, 4).alias("prefix")).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    return per_prefix.groupBy("branch_id").agg(
        F.max_by(F.struct("prefix", "n"), F.struct(F.col("n"), -F.col("first_id"))).alias("best"),
        F.sum("n").alias("agents"),
    ).select("branch_id", F.col("best.prefix").alias("prefix"), F.col("best.n").alias("prefix_count"),
             F.col("agents").cast("long").alias("agents"))


def with_system_users(rows: DataFrame, staff: DataFrame, branches: DataFrame, suffixes: DataFrame,
                      roster) -> DataFrame:
    """Resolve hunt-group, auto-attendant and main-line users of upload rows.

    The first that applies: the agent at the answering extension; the branch named inside the
    user name; the branch of the agent whom the called number belongs to; a seat named after
    the last 5 digits of the called (else the calling) number. Adds _u1 (the user's new name;
    other users keep theirs), _staff0, _hg_branch0, _hg_dm0 and system_dropped (nothing
    applies). The names are read from rows a second time, so rows should be stored ones.
    """
    c = F.col
    df = rows.withColumn("_u0", c("user_name"))
    df = df.withColumn("_sys", (c("_u0") != "") & is_system_user(c("_u0")))
    df = with_suffix_match(df, F.when(c("_sys"), c("answered_ext")), "_ext_staff", suffixes, roster)
    names = rows.filter((c("user_name") != "") & is_system_user(c("user_name"))).select(c("user_name").alias("_u0"))
    found = contained_branch(names, "_u0", branches, roster).select(
        "_u0", c("b_id").alias("_sb_id"), c("b_name").alias("_sb_name"), c("b_dm").alias("_sb_dm"))
    df = lookup_join(df, found, "_u0", "left")
    df = with_suffix_match(df, F.when(c("_sys"), c("called_tn")), "_called_staff", suffixes, roster)
    df = df.join(roster(staff.select(c("id").alias("_called_staff"), c("branch_id").alias("_cs_branch"),
                                     c("dm_id").alias("_cs_dm"))), "_called_staff", "left")
    df = df.join(roster(active(branches).select(c("id").alias("_cs_branch"), c("name").alias("_cs_branch_name"))),
                 "_cs_branch", "left")
    seat_digits = F.when(digits(c("called_tn")) != "", last_digits(c("called_tn"), 5)).otherwise(
        last_digits(c("calling_tn"), 5))
    by_ext = c("_sys") & c("_ext_staff").isNotNull()
    by_branch = c("_sys") & ~by_ext & c("_sb_id").isNotNull()
    by_called = c("_sys") & ~by_ext & ~by_branch & c("_cs_branch").isNotNull()
    as_seat = c("_sys") & ~by_ext & ~by_branch & ~by_called
    return df.select(
        *rows.columns,
        (as_seat & (seat_digits == "")).alias("system_dropped"),
        F.when(by_ext, c("_ext_staff")).alias("_staff0"),
        F.when(by_branch, c("_sb_id")).when(by_called, c("_cs_branch")).alias("_hg_branch0"),
        F.when(by_branch, c("_sb_dm")).when(by_called, c("_cs_dm")).alias("_hg_dm0"),
        F.when(by_branch, F.concat(F.lit("HG-"), c("_sb_name")))
        .when(by_called, F.concat(F.lit("HG-"), F.coalesce(c("_cs_branch_name"), c("_cs_branch").cast("string"))))
        .when(as_seat & (seat_digits != ""), F.concat(F.lit("HG-Seat-"), seat_digits))
        .otherwise(c("_u0")).alias("_u1"),
    )


# A seat position word at the end of a name.
POSITION_PATTERN = "(?i)(" + "|".join(POSITION_WORDS) + r")\s*$"


def position_of(name: Column) -> Column:
    """The seat number written as the name's last word (one..five), else null."""
    word = F.lower(F.regexp_extract(name, POSITION_PATTERN, 1))
    digit = F.lit(None).cast("int")
    for text, number in POSITION_WORDS.items():
        digit = F.when(word == text, F.lit(number)).otherwise(digit)
    return digit


def numbered_positions(names: DataFrame, name_col: str, staff: DataFrame, branches: DataFrame,
                       hint=None) -> DataFrame:
    """Seat names like '<branch> Front Three': the branch inside the name and the agent at that
    branch's position extension (modal prefix + position digit), if any.

    Output per distinct name with a position word and a branch: name_col, position,
    branch_id, dm_id (the branch's), staff_id (maybe null).
    """
    seats = names.select(name_col).distinct().withColumn("position", position_of(F.col(name_col))).filter(
        F.col("position").isNotNull())
    h = hint or bounded
    found = contained_branch(seats, name_col, branches, hint)
    seats = seats.join(found, name_col, "inner")
    prefixes = modal_prefixes(staff, branches).select(F.col("branch_id").alias("b_id"), "prefix")
    seats = seats.join(h(prefixes), "b_id", "left")
    ext = F.concat(F.col("prefix"), F.col("position").cast("string"))
    seats = seats.withColumn("_ext", ext)
    by_ext = agents_of_branches(staff).groupBy(F.col("branch_id").alias("b_id"), F.col("extension").alias("_ext")).agg(
        F.min("id").alias("staff_id"))
    seats = seats.join(h(by_ext), ["b_id", "_ext"], "left")
    return seats.select(name_col, F.col("position").cast("int").alias("position"), F.col("b_id").alias("branch_id"),
                        F.col("b_dm").alias("dm_id"), "staff_id")


# Branch override rule: a name carrying this street number and street word belongs to this branch.
OVERRIDE_NUMBER = "4333"
OVERRIDE_WORD = "kedzie"
OVERRIDE_BRANCH = "archer"


def override_target(branches: DataFrame, branch_name: str = OVERRIDE_BRANCH) -> DataFrame:
    """One row: the lowest-id active branch whose compact name equals branch_name (maybe null)."""
    target = active(branches).filter(norm_compact(F.col("name")) == branch_name.lower())
    return target.agg(F.min_by(F.struct(F.col("id").alias("o_branch"), F.col("dm_id").alias("o_dm")),
                               F.col("id")).alias("o")).select("o.*")


def has_override(name: Column, number: str = OVERRIDE_NUMBER, word: str = OVERRIDE_WORD) -> Column:
    return F.coalesce(name.contains(number) & F.lower(name).contains(word.lower()), F.lit(False))

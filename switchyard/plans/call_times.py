"""Reports on the exact time of calls: calls back to missed callers, and calls running at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.operators.calls import live
from switchyard.sources.tables import CallStore

DAY_SECONDS = 86_400
CLOCK = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\s*([AaPp])[Mm])?$"


def second_of_day(call_time: Column) -> Column:
    """Seconds since midnight of H:MM or H:MM:SS, on the 12-hour clock if AM or PM follows.
    Other texts and impossible times give null."""
    text = F.trim(call_time)
    part = lambda n: F.regexp_extract(text, CLOCK, n)
    hour, half = part(1).try_cast("int"), F.upper(part(4))
    hour = F.when((half == "") & (hour < 24), hour).when(
        (half != "") & hour.between(1, 12), hour % 12 + F.when(half == "P", 12).otherwise(0))
    minute, second = part(2).try_cast("int"), F.coalesce(part(3).try_cast("int"), F.lit(0))
    return F.when((minute < 60) & (second < 60), hour * 3600 + minute * 60 + second)


def _timed_calls(store: CallStore) -> DataFrame:
    """Live calls with day (since 1970) and moment (seconds since 1970), null where unknown."""
    day = F.unix_date("call_date").cast("long")
    return live(store.cdr_records).withColumn("day", day).withColumn(
        "moment", F.col("day") * DAY_SECONDS + second_of_day(F.col("call_time")))


def missed_call_callbacks(store: CallStore) -> DataFrame:
    """For every missed inbound call, the first later outbound call to that number and the wait.

    A caller's calls are searched day by day, with the first call back of each later day known
    from one row per day, so a very frequent caller is spread over as many tasks as days.
    """
    calls = _timed_calls(store)
    digits = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), "[^0-9]", "")
    missed = calls.filter("direction = 'Inbound' and not answered").select(
        "id", "day", "moment", digits("calling_tn").alias("phone"), F.lit(None).cast("struct<moment:bigint,id:bigint>").alias("back"),
    ).filter("phone <> ''")
    backs = calls.filter("direction = 'Outbound' and moment is not null").select(
        "day", "moment", digits("called_tn").alias("phone"), F.struct("moment", "id").alias("back")).filter("phone <> ''")
    backs = backs.groupBy("phone", "day", "moment").agg(F.min("back").alias("back"))
    events = missed.filter("moment is not null").unionByName(backs, allowMissingColumns=True)
    later_today = Window.partitionBy("phone", "day").orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("phone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("phone", "day").agg(F.min("back").alias("first")).select(
        "phone", "day", F.min("first").over(later_days).alias("next_days"))
    found = events.withColumn("today", F.min("back").over(later_today)).filter("id is not null").join(days, ["phone", "day"])
    first = F.coalesce("today", "next_days")
    timed = found.select("id", F.col("phone").alias("caller_phone"), first["id"].alias("callback_id"),
                         (first["moment"] - F.col("moment")).alias("wait_secs"))
    untimed = missed.filter("moment is null").select("id", F.col("phone").alias("caller_phone"))
    return timed.unionByName(untimed, allowMissingColumns=True)


def branch_peak_calls(store: CallStore) -> DataFrame:
    """The most calls that each branch had running at once on each day, and when first.

    Starts and ends are netted per second before anything is ordered; each day then adds up its
    own seconds, on top of the calls still running at midnight.
    """
    calls = _timed_calls(store).filter("branch_id is not null and duration_secs > 0 and moment is not null")
    steps = calls.select("branch_id", F.explode(F.array(
        F.struct(F.col("moment").alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("moment") + F.col("duration_secs")).alias("at"), F.lit(-1).alias("step")))).alias("e"))
    seconds = steps.groupBy("branch_id", "e.at").agg(
        F.sum("e.step").alias("change"), F.max("e.step").alias("starts")).withColumn(
        "day", F.floor(F.col("at") / DAY_SECONDS))
    earlier = Window.partitionBy("branch_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("branch_id", "day").agg(F.sum("change").alias("change")).select(
        "branch_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    today = Window.partitionBy("branch_id", "day").orderBy("at")
    running = seconds.withColumn("running", F.sum("change").over(today)).filter("starts = 1").join(
        carried, ["branch_id", "day"])
    peak = running.groupBy("branch_id", "day").agg(F.max(F.struct(
        (F.col("running") + F.col("carried")).alias("calls"), (-F.col("at")).alias("before"))).alias("p"))
    return peak.select("branch_id", F.date_from_unix_date(F.col("day").cast("int")).alias("call_date"),
                       F.col("p.calls").alias("peak_calls"), (-F.col("p.before") % DAY_SECONDS).cast("int").alias("peak_second"))


def agent_talk_days(store: CallStore) -> DataFrame:
    """How each agent's day was filled: time in conversation (overlapping calls once), first start, last
    end, and the longest pause between them, in seconds of the day.

    Calls that begin in the same second are merged first, so that an agent's day has at most as many
    rows to put in order as it has seconds, however many calls it holds.
    """
    calls = live(store.cdr_records).filter("answered and staff_id is not null and duration_secs > 0 and call_date is not null")
    starts = calls.withColumn("start", second_of_day(F.col("call_time"))).filter("start is not null").groupBy(
        "staff_id", "call_date", "start").agg(F.count("*").alias("calls"), F.max("duration_secs").cast("long").alias("longest"))
    starts = starts.withColumn("end", F.col("start") + F.col("longest"))
    earlier = Window.partitionBy("staff_id", "call_date").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    busy = starts.withColumn("busy_until", F.coalesce(F.max("end").over(earlier), F.col("start")))
    return busy.groupBy("staff_id", "call_date").agg(
        F.sum("calls").alias("calls"),
        F.sum(F.greatest(F.col("end") - F.greatest("start", "busy_until"), F.lit(0))).alias("talk_secs"),
        F.min("start").cast("long").alias("first_second"),
        F.max("end").alias("last_second"),
        F.max(F.greatest(F.col("start") - F.col("busy_until"), F.lit(0))).cast("long").alias("longest_pause_secs"),
    )

"""Loading application users from a JSON user list.

The list is a JSON array of user objects (name, username, role, branches_managed, active,
and possibly a password, which is never read). Inactive entries are skipped; a user is
linked to the staff member with the same username; the e-mail is the lower-cased username
at the given domain. Existing accounts (same e-mail) keep their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.joins import lookup_join

USER_LIST_SCHEMA = ("name string, username string, role string, branches_managed array<bigint>, "
                    "active boolean")


def read_user_list(spark: SparkSession, path: str, staff: DataFrame, app_users: DataFrame,
                   email_domain: str) -> DataFrame:
    """The app_users rows a user list creates or updates (id, email, username, name, role,
    staff_id, branches_managed, active, created_at, updated_at)."""
    raw = spark.read.schema(USER_LIST_SCHEMA).option("multiLine", True).json(path)
    users = raw.filter(F.coalesce(F.col("active"), F.lit(True)) & F.col("username").isNotNull())
    users = users.withColumn("email", F.concat(F.lower(F.trim(F.col("username"))), F.lit("@" + email_domain)))
    by_username = staff.filter(F.col("username").isNotNull()).groupBy("username").agg(F.min("id").alias("staff_id"))
    users = lookup_join(users, by_username, "username", "left")
    existing = app_users.select(F.col("email"), F.col("id").alias("_old_id"), F.col("created_at").alias("_created"))
    users = users.join(existing, "email", "left")
    # New accounts get a stable uuid-shaped id from the e-mail, so reloading changes nothing.
    stable = F.sha2(F.col("email"), 256)
    generated = F.concat_ws("-", F.substring(stable, 1, 8), F.substring(stable, 9, 4), F.substring(stable, 13, 4),
                            F.substring(stable, 17, 4), F.substring(stable, 21, 12))
    now = F.current_timestamp()
    return users.select(
        F.coalesce(F.col("_old_id"), generated).alias("id"), "email", "username", "name", "role", "staff_id",
        F.coalesce(F.col("branches_managed"), F.array().cast("array<bigint>")).alias("branches_managed"),
        F.lit(True).alias("active"), F.coalesce(F.col("_created"), now).alias("created_at"), now.alias("updated_at"))

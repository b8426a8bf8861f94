"""Queries over the profile collection and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import tables as TB
from streamtally.operators.history import net_changes, versions
from streamtally.plans.common import table
from streamtally.session import land

FIND_GAME = "chess3"
FIND_SCHOOL = "Northvale School 1"
PAGE_NAME = "Arlo Ashdown"
PAGE_NO = 2
PAGE_SIZE = 10

# Profiles matching either filter, in DuckDB SQL.
TABLE_FIND_SQL = """
SELECT * FROM profiles WHERE interests.game = 'chess3' OR school = 'Northvale School 1'
"""

# Number of profiles, in DuckDB SQL.
TABLE_COUNT_SQL = "SELECT count(*)::BIGINT AS count FROM profiles"

# Page 2 (size 10) of the profiles named 'Arlo Ashdown' by id, in DuckDB SQL.
TABLE_PAGE_SQL = """
SELECT * FROM profiles WHERE name = 'Arlo Ashdown' ORDER BY id LIMIT 10 OFFSET 10
"""

# Profiles requested by a well-formed id in the change log, in DuckDB SQL.
TABLE_FIND_BY_ID_SQL = """
SELECT * FROM profiles WHERE id IN
  (SELECT lower(id) FROM profile_changes WHERE regexp_full_match(id, '[0-9a-fA-F]{24}'))
"""

# Profiles plus the first insert of every new well-formed id, in DuckDB SQL.
TABLE_INSERT_SQL = """
WITH ins AS (
  SELECT lower(id) AS id, name, school, interests FROM profile_changes
  WHERE action = 'insert' AND regexp_full_match(id, '[0-9a-fA-F]{24}')
  QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY change_seq) = 1)
SELECT id, name, school, interests FROM profiles
UNION ALL
SELECT id, name, school, interests FROM ins WHERE id NOT IN (SELECT lower(id) FROM profiles)
"""

# Profiles with the latest upsert per well-formed id replacing or adding the row, in
# DuckDB SQL.
TABLE_UPSERT_SQL = """
WITH up AS (
  SELECT lower(id) AS id, name, school, interests FROM profile_changes
  WHERE action = 'upsert' AND regexp_full_match(id, '[0-9a-fA-F]{24}')
  QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY change_seq DESC) = 1)
SELECT id, name, school, interests FROM profiles WHERE lower(id) NOT IN (SELECT id FROM up)
UNION ALL
SELECT id, name, school, interests FROM up
"""

# Profiles left after the well-formed delete requests, in DuckDB SQL.
TABLE_DELETE_SQL = """
SELECT * FROM profiles WHERE id NOT IN
  (SELECT lower(id) FROM profile_changes WHERE action = 'delete' AND regexp_full_match(id, '[0-9a-fA-F]{24}'))
"""


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "profiles")


def _changes(spark: SparkSession, base_dir: str, action: str | None = None) -> DataFrame:
    ch = table(spark, base_dir, "profile_changes")
    return ch if action is None else ch.where(F.col("action") == action)


def table_find(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles whose game is chess3 or whose school is Northvale School 1."""
    return TB.find(_profiles(spark, base_dir), F.col("interests.game") == FIND_GAME, F.col("school") == FIND_SCHOOL)


def table_find_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles named by any id of the change log (malformed ids match nothing)."""
    return TB.find_by_ids(_profiles(spark, base_dir), _changes(spark, base_dir))


def table_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of profiles."""
    return TB.count(_profiles(spark, base_dir))


def table_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 2, ten per page, of the profiles named Arlo Ashdown in id order."""
    return TB.page(_profiles(spark, base_dir), F.col("name") == PAGE_NAME, PAGE_NO, PAGE_SIZE)


def table_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles plus the accepted inserts of the change log, written to a new path."""
    return land(TB.insert(_profiles(spark, base_dir), _changes(spark, base_dir, "insert")), "table-insert")


def table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with the latest upsert per id applied, written to a new path."""
    return land(TB.upsert(_profiles(spark, base_dir), _changes(spark, base_dir, "upsert")), "table-upsert")


def table_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with the patches applied in order, written to a new path (the
    per-patch report is written beside it)."""
    patched, report = TB.patch(_profiles(spark, base_dir), _changes(spark, base_dir, "patch"))
    result = land(patched, "table-patch")
    land(report, "table-patch-report")
    return result


def table_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles left after the delete requests, written to a new path (the per-request
    deletion report is written beside it)."""
    remaining, report = TB.delete(_profiles(spark, base_dir), _changes(spark, base_dir, "delete"))
    result = land(remaining, "table-delete")
    land(report, "table-delete-report")
    return result


def profile_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole change log applied in order, written to a new path."""
    return land(TB.apply_changes(_profiles(spark, base_dir), _changes(spark, base_dir)), "profile-change-apply")


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version that each profile has had, with the changes that began and ended it:
    ``(id, from_seq, to_seq, name, school, interests)``."""
    return versions(_profiles(spark, base_dir), _changes(spark, base_dir))


def profile_net_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log boiled down to at most one change for each profile:
    ``(id, action, name, school, interests, set_fields)``."""
    return net_changes(_profiles(spark, base_dir), _changes(spark, base_dir))

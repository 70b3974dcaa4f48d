"""Launch history: dated launches by state and vehicle family, with rare values folded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import events
from chainscope.sources import tables

# Vehicle families that keep their name.
FAMILIES = ("Falcon9", "R-7", "R-14", "Thor", "DF5", "R-36", "Proton", "Titan", "Zenit", "Atlas")
# State codes that keep a name of their own.
STATES = {"US": "United States", "SU": "Soviet Union", "RU": "Russia", "CN": "China"}


def recode_launches(spark: SparkSession, data_dir: str, families=FAMILIES, states=None) -> DataFrame:
    """One row per launch with a full date: its state and vehicle family, all but the listed ones as "Other".

    Codes and vehicle names compare exactly; padding around a family's name doesn't count.
    """
    log = tables.read_table(spark, data_dir, "launch_log", ["launch_tag", "launch_date", "lv_state", "lv_type"])
    vehicles = tables.read_table(spark, data_dir, "launch_vehicles", ["lv_name", "lv_family"]).select(
        F.col("lv_name").alias("code"), F.trim("lv_family").alias("name"))
    recoded = events.recode_event_log(log, vehicles, list(families), code="lv_type", date_text="launch_date")
    named = F.create_map(*[F.lit(part) for pair in (states or STATES).items() for part in pair])
    state = F.coalesce(F.try_element_at(named, F.coalesce("lv_state", F.lit(""))), F.lit(events.OTHER))
    return recoded.select("launch_tag", "date", state.alias("state"), F.col("lv_state").alias("state_id"),
                          F.col("name").alias("family"))


# Reference SQL (DuckDB) for the default parameters, over views named after the tables.
RECODE_LAUNCHES_SQL = """
SELECT launch_tag, CAST(try_strptime(regexp_extract(launch_date, '^[0-9]{4} [A-Z][a-z]{2} +[0-9]{1,2}'), '%Y %b %d') AS DATE) AS date,
       CASE lv_state WHEN 'US' THEN 'United States' WHEN 'SU' THEN 'Soviet Union' WHEN 'RU' THEN 'Russia'
                     WHEN 'CN' THEN 'China' ELSE 'Other' END AS state,
       lv_state AS state_id,
       CASE WHEN trim(lv_family) IN ('Falcon9', 'R-7', 'R-14', 'Thor', 'DF5', 'R-36', 'Proton', 'Titan', 'Zenit', 'Atlas')
            THEN trim(lv_family) ELSE 'Other' END AS family
FROM launch_log LEFT JOIN launch_vehicles ON lv_name = lv_type
WHERE regexp_matches(launch_date, '^[0-9]{4} [A-Z][a-z]{2} +[0-9]{1,2}')
"""

REFERENCE_SQL = {"recode_event_log": RECODE_LAUNCHES_SQL}

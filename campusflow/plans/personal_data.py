"""Subject access requests: everything that the tables hold about a person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.session import new_work_dir, written_table
from campusflow.sources.tables import load

# The columns of each table that name a person by id.
PERSON_COLUMNS = {
    "learners": ["userid"], "enrolments": ["userid"], "logstore": ["userid", "relateduserid", "realuserid"],
    "quiz_attempts": ["userid"], "question_attempts": ["userid"], "grade_history": ["userid", "loggeduser"],
    "forum_posts": ["userid"], "xapi_statements": ["userid"], "group_members": ["userid"],
    "assessments": ["author", "reviewer"], "texts": ["userid"],
}


def whole_record(columns: list[str]) -> Column:
    """A row as JSON with every column, nulls and fractions of a second included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def about(records: DataFrame, named: DataFrame, users: DataFrame) -> DataFrame:
    """Those of ``records`` that are about one of ``users``; ``named`` holds every userid in them.

    Either most people are wanted or few, so the shorter list is joined: it is small as a rule, and then the records stay in place.
    """
    wanted = users.select("userid", F.lit(True).alias("wanted")).distinct()
    people = written_table(named.distinct().join(wanted, "userid", "left"), "people")
    n, n_wanted = people.agg(F.count("*"), F.count("wanted")).first()
    few = n_wanted * 2 < n
    listed = people.where(F.col("wanted").isNotNull() if few else F.col("wanted").isNull()).select("userid")
    listed = written_table(listed, "listed-people")  # its size is then known to the planner
    return records.where("userid is not null").join(listed, "userid", "left_semi" if few else "left_anti")


def person_records(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """(``userid``, ``table_name``, ``record``): each record for each of ``users`` that it names.

    ``tables`` holds the tables of ``PERSON_COLUMNS`` by name. Answers to questions name nobody themselves;
    they belong to the user of their quiz attempt. Rows that are equal in all columns come as often as they are stored.
    """
    def named(name: str) -> DataFrame:
        df = tables[name].withColumn("record", whole_record(tables[name].columns))
        if name == "question_attempts":
            takers = tables["quiz_attempts"].select(F.col("uniqueid").alias("questionusageid"), "userid").distinct()
            df = df.select("questionusageid", "record").join(takers, "questionusageid")
        people = F.array_distinct(F.array(*PERSON_COLUMNS[name]))
        return df.select(F.explode(people).alias("userid"), F.lit(name).alias("table_name"), "record")

    everyone = reduce(DataFrame.unionByName, map(named, PERSON_COLUMNS))
    ids = [tables[name].select(F.explode(F.array(*columns)).alias("userid")) for name, columns in PERSON_COLUMNS.items()
           if name != "question_attempts"]  # its people are among those of quiz_attempts
    return about(everyone, reduce(DataFrame.unionByName, ids), users)


def in_order(records: DataFrame) -> DataFrame:
    """Each record once, in order of their person; a person with very many records is spread over several partitions.

    Equal records share a range, so the one shuffle that puts records in order also brings copies together.
    """
    place = ["userid", "table_name", "part"]
    same = Window.partitionBy(*place, "record").orderBy("part")
    return (records.withColumn("part", F.xxhash64("record")).repartitionByRange(*place)
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").drop("part", "copy"))


def export_records(records: DataFrame, path: str) -> None:
    """Write each record once, in order of their person, so that reading one person's opens only the files that hold them."""
    in_order(records).write.option("compression", "zstd").parquet(path)


def personal_data_export(spark: SparkSession, base_dir: str, users: list[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Export all records about ``users`` (everyone known, if not given) and count them per user and table.

    The records are written to ``records`` under ``out_dir``; ids that no learner has are left out.
    """
    known = load(spark, base_dir, "learners", ["userid"])
    if users is not None:
        known = known.join(spark.createDataFrame([(u,) for u in users], "userid bigint"), "userid", "left_semi")
    path = f"{out_dir or new_work_dir(spark, 'personal-data')}/records"
    export_records(person_records({name: load(spark, base_dir, name) for name in PERSON_COLUMNS}, known), path)
    return spark.read.parquet(path).groupBy("userid", "table_name").agg(F.count("*").alias("records"))


PERSONAL_DATA_EXPORT_SQL = """
WITH r AS (
  SELECT 'learners' AS table_name, [userid] AS people, md5(t::VARCHAR) AS record FROM learners t
  UNION ALL SELECT 'enrolments', [userid], md5(t::VARCHAR) FROM enrolments t
  UNION ALL SELECT 'logstore', [userid, relateduserid, realuserid], md5(t::VARCHAR) FROM logstore t
  UNION ALL SELECT 'quiz_attempts', [userid], md5(t::VARCHAR) FROM quiz_attempts t
  UNION ALL SELECT 'question_attempts', [a.userid], md5(t::VARCHAR)
            FROM question_attempts t JOIN quiz_attempts a ON a.uniqueid = t.questionusageid
  UNION ALL SELECT 'grade_history', [userid, loggeduser], md5(t::VARCHAR) FROM grade_history t
  UNION ALL SELECT 'forum_posts', [userid], md5(t::VARCHAR) FROM forum_posts t
  UNION ALL SELECT 'xapi_statements', [userid], md5(t::VARCHAR) FROM xapi_statements t
  UNION ALL SELECT 'group_members', [userid], md5(t::VARCHAR) FROM group_members t
  UNION ALL SELECT 'assessments', [author, reviewer], md5(t::VARCHAR) FROM assessments t
  UNION ALL SELECT 'texts', [userid], md5(t::VARCHAR) FROM texts t),
p AS (SELECT DISTINCT table_name, record, unnest(people) AS userid FROM r)
SELECT userid, table_name, count(*) AS records FROM p WHERE userid IN (SELECT userid FROM learners) GROUP BY ALL
"""

"""Declared schemas of the learning-platform tables and a projected loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark DDL of each stored table, column order as stored.
SCHEMAS: dict[str, str] = {
    "courses": "courseid bigint, category bigint, shortname string, fullname string, idnumber string, "
               "format string, startdate bigint, enddate bigint, visible boolean, groupmode int, lang string, "
               "cohort_links array<string>, timecreated bigint",
    "course_modules": "cmid bigint, courseid bigint, section int, modname string, instance bigint, name string, "
                      "intro string, visible boolean, added bigint, timeopen bigint, duedate bigint, "
                      "cutoffdate bigint, grademax decimal(10,5), gradepass decimal(10,5), attempts_allowed int, "
                      "delay_seconds int, timelimit int, subnet string, grademethod int, completion int, "
                      "options string",
    "learners": "userid bigint, username string, firstname string, lastname string, email string, "
                "idnumber string, auth string, suspended boolean, deleted boolean, timecreated bigint, "
                "firstaccess bigint, lastaccess bigint, country string, lang string, trackforums boolean, "
                "cohorts array<string>",
    "enrolments": "enrolid bigint, userid bigint, courseid bigint, method string, role string, status int, "
                  "timestart bigint, timeend bigint, timecreated bigint, timemodified bigint",
    "logstore": "id bigint, eventname string, component string, action string, target string, "
                "objecttable string, objectid bigint, crud string, edulevel int, contextid bigint, "
                "contextlevel int, contextinstanceid bigint, userid bigint, courseid bigint, "
                "relateduserid bigint, anonymous boolean, other string, timecreated bigint, origin string, "
                "ip string, realuserid bigint",
    "quiz_attempts": "attemptid bigint, uniqueid bigint, quiz bigint, userid bigint, attempt int, state string, "
                     "preview boolean, timestart bigint, timefinish bigint, timemodified bigint, "
                     "sumgrades decimal(10,5), ip string",
    "question_attempts": "id bigint, questionusageid bigint, slot int, questionid bigint, qtype string, "
                         "maxmark decimal(12,7), mark decimal(12,7), responsesummary string, "
                         "questionsummary string, timemodified bigint",
    "grade_history": "id bigint, action int, oldid bigint, itemid bigint, userid bigint, rawgrade decimal(18,5), "
                     "rawgrademax decimal(18,5), finalgrade decimal(18,5), overridden bigint, source string, "
                     "loggeduser bigint, feedback string, timemodified bigint",
    "submissions": "course string, assignment string, student string, question string, score double, "
                   "plagiarism double",
    "forum_posts": "id bigint, discussion bigint, parent bigint, userid bigint, courseid bigint, cmid bigint, "
                   "created bigint, modified bigint, subject string, message string, messageformat int, "
                   "tags array<string>",
    "xapi_statements": "statement_id string, received timestamp, userid bigint, payload string",
    "user_uploads": "line bigint, username string, firstname string, lastname string, email string, "
                    "cohort1 string, course1 string, role1 string, auth string",
    "group_members": "memberid bigint, groupid bigint, courseid bigint, groupname string, groupings array<string>, "
                     "userid bigint, timeadded bigint",
    "course_rules": "ruleid bigint, purpose string, courseid bigint, kind string, cmid bigint, negated boolean, "
                    "timepoint bigint, itemid bigint, minpercent decimal(10,5), maxpercent decimal(10,5), "
                    "groupid bigint, grouping string, prerequisite bigint",
    "assessments": "assessmentid bigint, cmid bigint, author bigint, reviewer bigint, aspect int, "
                   "mark decimal(10,5), maxmark decimal(10,5), weight int",
    "texts": "textid bigint, kind string, entryid bigint, version int, cmid bigint, courseid bigint, userid bigint, "
             "name string, body string, status string, tags array<string>, prompttokens bigint, "
             "completiontokens bigint, timemodified bigint",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema; optional column projection reaches the scan."""
    df = spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df

"""Course completion and activity availability per enrolled student, by the rules of ``course_rules``.

Both results have a row for each student and course or activity, so they are expanded inside a course by
joining students with the course's rules on courseid, never across the whole site.

Completion criteria of a course:

* ``activity``: the student has viewed the activity and, where its tracking (``completion`` 2) asks for a pass
  grade, has a current grade of at least that. It is met at the later of the two.
* ``date``: ``timepoint`` has passed.
* ``course``: the student has completed the course ``prerequisite``.

Access conditions of an activity: ``date_from`` and ``date_until`` (``timepoint``), ``grade`` (a current grade for
``itemid`` of at least ``minpercent`` and under ``maxpercent``; any grade where both are null), ``group`` (a
member of ``groupid``, or of any group of the course where that is null) and ``grouping`` (a member of a group in
it). A condition that names something missing is not met; ``negated`` turns the outcome of any condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.grades import current_grades
from campusflow.session import new_work_dir, written_table
from campusflow.sources.tables import load

NOW = 1769904000
ACTIVITY_LEVEL = 70


def student_enrolments(enrolments: DataFrame) -> DataFrame:
    return enrolments.where(F.col("role") == "student").select("courseid", "userid").distinct()


def first_views(log: DataFrame) -> DataFrame:
    return (log.where((F.col("contextlevel") == ACTIVITY_LEVEL) & (F.col("crud") == "r"))
            .groupBy("userid", F.col("contextinstanceid").alias("cmid"))
            .agg(F.min("timecreated").alias("viewed_at")))


def own_criteria(students: DataFrame, rules: DataFrame, modules: DataFrame, log: DataFrame, history: DataFrame,
                 now: int = NOW) -> DataFrame:
    """(courseid, userid, ruleid, met_at) for each activity and date criterion; ``met_at`` is null until it is met."""
    tracked = modules.select("cmid", "completion", "gradepass")
    grades = current_grades(history).select(F.col("itemid").alias("cmid"), "userid", "finalgrade",
                                            F.col("timemodified").alias("graded_at"))
    activities = (students.join(rules.where("kind = 'activity'").select("courseid", "ruleid", "cmid"), "courseid")
                  .join(tracked, "cmid", "left").join(first_views(log), ["userid", "cmid"], "left")
                  .join(grades, ["userid", "cmid"], "left"))
    needs_grade = F.coalesce((F.col("completion") == 2) & F.col("gradepass").isNotNull(), F.lit(False))
    met_at = (F.when(~needs_grade, F.col("viewed_at"))
              .when(F.col("viewed_at").isNotNull() & (F.col("finalgrade") >= F.col("gradepass")), F.greatest("viewed_at", "graded_at")))
    dates = students.join(rules.where("kind = 'date'"), "courseid")
    return (activities.select("courseid", "userid", "ruleid", met_at.alias("met_at"))
            .unionByName(dates.select("courseid", "userid", "ruleid",
                                      F.when(F.col("timepoint") <= now, F.col("timepoint")).alias("met_at"))))


def _completed_at(mode: str) -> Column:
    """When a course is complete, from the numbers and times of its own criteria and its prerequisites."""
    met = F.col("own_met") + F.coalesce("courses_met", F.lit(0))
    if mode.upper() == "ALL":
        return F.when((met == F.col("criteria")) & (met > 0), F.greatest("own_last", "courses_last"))
    if mode.upper() == "ANY":
        return F.least("own_first", "courses_first")
    raise ValueError(f"unknown mode {mode!r}")


def _prerequisites_met(rows: DataFrame, needs: DataFrame, done: DataFrame) -> DataFrame:
    """For (courseid, userid) of ``rows``: how many prerequisites the student has completed, and when."""
    earned = done.select(F.col("courseid").alias("prerequisite"), "userid", "completed_at")
    return (rows.select("courseid", "userid").join(needs, "courseid").join(earned, ["prerequisite", "userid"])
            .groupBy("courseid", "userid").agg(F.count("*").alias("courses_met"), F.max("completed_at").alias("courses_last"),
                                               F.min("completed_at").alias("courses_first")))


def course_completion_of(rules: DataFrame, modules: DataFrame, enrolments: DataFrame, log: DataFrame, history: DataFrame,
                         mode: str = "ALL", now: int = NOW) -> DataFrame:
    """Completion of each student's courses, prerequisites included.

    A completed course can complete those that require it, so completions spread in rounds: each looks only at
    the students' courses that require one completed in the round before. Courses that wait for each other
    start no round and stay incomplete, unless with ``mode`` ANY another criterion completes one of them.
    """
    spark = rules.sparkSession
    rules = rules.where("purpose = 'completion'")
    students = student_enrolments(enrolments)
    own = own_criteria(students, rules, modules, log, history, now).groupBy("courseid", "userid").agg(
        F.count("met_at").alias("own_met"), F.max("met_at").alias("own_last"), F.min("met_at").alias("own_first"))
    needs = rules.where("kind = 'course'").select("courseid", "prerequisite")
    state = written_table(
        students.join(own, ["courseid", "userid"], "left")
        .join(rules.groupBy("courseid").agg(F.count("*").alias("criteria")), "courseid", "left")
        .withColumns({"own_met": F.coalesce("own_met", F.lit(0)), "criteria": F.coalesce("criteria", F.lit(0))}), "course-criteria")

    folder, rounds = new_work_dir(spark, "completions"), 0
    no_courses = {"courses_met": F.lit(0), "courses_last": F.lit(None).cast("long"), "courses_first": F.lit(None).cast("long")}
    found = state.withColumns(no_courses)
    while True:
        new = found.select("courseid", "userid", _completed_at(mode).alias("completed_at")).where("completed_at is not null")
        if rounds:  # what is known already is no news, unless it happened earlier
            known = done.withColumnRenamed("completed_at", "known_at")
            new = (new.join(known, ["courseid", "userid"], "left").where("known_at is null or completed_at < known_at")
                   .drop("known_at"))
        new.write.parquet(f"{folder}/round={rounds}")
        done = spark.read.parquet(folder).groupBy("courseid", "userid").agg(F.min("completed_at").alias("completed_at"))
        news = spark.read.parquet(f"{folder}/round={rounds}")
        if news.isEmpty():
            break
        rounds += 1
        waiting = (news.select(F.col("courseid").alias("prerequisite"), "userid").join(needs, "prerequisite")
                   .select("courseid", "userid").distinct())
        touched = state.join(waiting, ["courseid", "userid"])
        found = touched.join(_prerequisites_met(touched, needs, done), ["courseid", "userid"], "left")

    met = F.col("own_met") + F.coalesce("courses_met", F.lit(0))
    return (state.join(_prerequisites_met(state, needs, done), ["courseid", "userid"], "left")
            .join(done, ["courseid", "userid"], "left")
            .select("courseid", "userid", "criteria", met.alias("met"),
                    F.round(F.try_divide(met * 100.0, F.col("criteria")), 2).alias("percent"),
                    F.col("completed_at").isNotNull().alias("completed"), F.col("completed_at").alias("timecompleted")))


def course_completion(spark: SparkSession, base_dir: str, mode: str = "ALL", now: int = NOW) -> DataFrame:
    """Per enrolled student and course: criteria, those met, percent done, completion and its time."""
    return course_completion_of(
        load(spark, base_dir, "course_rules"),
        load(spark, base_dir, "course_modules", ["cmid", "completion", "gradepass"]),
        load(spark, base_dir, "enrolments", ["courseid", "userid", "role"]),
        load(spark, base_dir, "logstore", ["contextlevel", "crud", "userid", "contextinstanceid", "timecreated"]),
        load(spark, base_dir, "grade_history"), mode, now)


def condition_holders(rules: DataFrame, modules: DataFrame, history: DataFrame, members: DataFrame) -> DataFrame:
    """(ruleid, userid): who has the grade or the membership that an access condition names, before negation."""
    tops = modules.select(F.col("cmid").alias("itemid"), "grademax")
    grades = (current_grades(history).where("finalgrade is not null").select("itemid", "userid", "finalgrade")
              .join(tops, "itemid", "left"))
    share, top = F.col("finalgrade") * 100, F.col("grademax")
    enough = (F.col("minpercent").isNull() | (share >= F.col("minpercent") * top)) & (
        F.col("maxpercent").isNull() | (share < F.col("maxpercent") * top))
    graded = rules.where("kind = 'grade'").select("ruleid", "itemid", "minpercent", "maxpercent").join(grades, "itemid").where(enough)
    members = members.where("userid is not null").select("courseid", "groupid", "groupings", "userid")
    named = rules.where("kind = 'group' and groupid is not null").select("ruleid", "courseid", "groupid")
    any_group = rules.where("kind = 'group' and groupid is null").select("ruleid", "courseid")
    grouping = rules.where("kind = 'grouping'").select("ruleid", "courseid", "grouping")
    of_grouping = members.select("courseid", "userid", F.explode("groupings").alias("grouping"))
    rows = [graded, named.join(members, ["courseid", "groupid"]),
            any_group.join(members.select("courseid", "userid").distinct(), "courseid"),
            grouping.join(of_grouping, ["courseid", "grouping"])]
    holders = rows[0].select("ruleid", "userid")
    for more in rows[1:]:
        holders = holders.unionByName(more.select("ruleid", "userid"))
    return holders.distinct()


def availability_matrix_of(rules: DataFrame, modules: DataFrame, enrolments: DataFrame, history: DataFrame,
                           members: DataFrame, now: int = NOW) -> DataFrame:
    """Per student and visible activity: its conditions, how many the student meets, which not, and the verdict."""
    rules = rules.where("purpose = 'access'")
    students = student_enrolments(enrolments)
    activities = modules.where("visible").select("courseid", "cmid")
    on_time = (F.when(F.col("kind") == "date_from", F.col("timepoint") <= now)
               .when(F.col("kind") == "date_until", F.col("timepoint") > now))
    conditions = (rules.join(activities.select("cmid"), "cmid", "left_semi")
                  .select("courseid", "cmid", "ruleid", "negated", F.coalesce(on_time, F.lit(False)).alias("on_time")))
    holders = condition_holders(rules, modules, history, members).withColumn("holds", F.lit(True))
    met = (F.col("on_time") | F.coalesce("holds", F.lit(False))) != F.col("negated")
    judged = (students.join(conditions, "courseid").join(holders, ["ruleid", "userid"], "left")
              .groupBy("cmid", "userid").agg(F.count("*").alias("conditions"), F.count_if(met).alias("met"),
                                             F.array_sort(F.collect_list(F.when(~met, F.col("ruleid")))).alias("unmet_rules")))
    none = F.coalesce("conditions", F.lit(0))
    return (students.join(activities, "courseid").join(judged, ["cmid", "userid"], "left")
            .select("courseid", "cmid", "userid", none.alias("conditions"), F.coalesce("met", F.lit(0)).alias("met"),
                    F.coalesce("unmet_rules", F.array().cast("array<bigint>")).alias("unmet_rules"),
                    (none == F.coalesce("met", F.lit(0))).alias("available")))


def availability_matrix(spark: SparkSession, base_dir: str, now: int = NOW) -> DataFrame:
    """Who can open which activity under its date, grade, group and grouping conditions."""
    return availability_matrix_of(load(spark, base_dir, "course_rules"), load(spark, base_dir, "course_modules"),
                                  load(spark, base_dir, "enrolments", ["courseid", "userid", "role"]),
                                  load(spark, base_dir, "grade_history"), load(spark, base_dir, "group_members"), now)

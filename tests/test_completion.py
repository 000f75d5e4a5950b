"""Completion and availability against plain loops over the same rows."""

from collections import defaultdict
from decimal import Decimal

import pytest

from campusflow.plans import completion
from campusflow.plans.grades import current_grades
from campusflow.sources.tables import load, schema_of


def rows_of(spark, folder):
    names = ("course_rules", "course_modules", "enrolments", "logstore", "group_members")
    tables = {name: load(spark, folder, name).collect() for name in names}
    grades = {(g.itemid, g.userid): g for g in current_grades(load(spark, folder, "grade_history")).collect()}
    return tables, grades


def completion_by_hand(tables, grades, mode, now):
    students = {(e.courseid, e.userid) for e in tables["enrolments"] if e.role == "student"}
    modules = {m.cmid: m for m in tables["course_modules"]}
    viewed = {}
    for e in tables["logstore"]:
        if e.contextlevel == 70 and e.crud == "r":
            key = e.userid, e.contextinstanceid
            viewed[key] = min(viewed.get(key, e.timecreated), e.timecreated)
    rules = defaultdict(list)
    for r in tables["course_rules"]:
        if r.purpose == "completion":
            rules[r.courseid].append(r)

    def met_at(rule, user, done):
        if rule.kind == "date":
            return rule.timepoint if rule.timepoint <= now else None
        if rule.kind == "course":
            return done.get((rule.prerequisite, user))
        seen, module, grade = viewed.get((user, rule.cmid)), modules.get(rule.cmid), grades.get((rule.cmid, user))
        if seen is None or not module or module.completion != 2 or module.gradepass is None:
            return seen
        passed = grade is not None and grade.finalgrade is not None and grade.finalgrade >= module.gradepass
        return max(seen, grade.timemodified) if passed else None

    done, before = {}, None
    while before != done:
        before = dict(done)
        for course, user in students:
            times = [met_at(r, user, before) for r in rules[course]]
            known = [t for t in times if t is not None]
            if known and (mode == "ANY" or len(known) == len(times)):
                done[course, user] = min(known) if mode == "ANY" else max(known)
    return {(c, u): (len(rules[c]), sum(met_at(r, u, done) is not None for r in rules[c]), done.get((c, u))) for c, u in students}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["ALL", "ANY"])
def test_completion(spark, data_root, folder, mode):
    tables, grades = rows_of(spark, f"{data_root}/{folder}")
    got = completion.course_completion(spark, f"{data_root}/{folder}", mode).collect()
    wanted = completion_by_hand(tables, grades, mode, completion.NOW)
    assert len(got) == len(wanted)
    assert {(r.courseid, r.userid): (r.criteria, r.met, r.timecompleted) for r in got} == wanted
    assert all(r.completed == (r.timecompleted is not None) for r in got)


def rules_frame(spark, rows):
    blank = dict.fromkeys(schema_of("course_rules").names) | {"negated": False}
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], schema_of("course_rules"))


def test_views_and_pass_grades(spark):
    """Activity 1 asks for a view, activity 2 for a pass grade too."""
    rules = rules_frame(spark, [{"ruleid": k, "purpose": "completion", "courseid": 5, "kind": "activity", "cmid": k} for k in (1, 2)])
    mods = spark.createDataFrame([(1, 5, 1, None), (2, 5, 2, 50.0), (3, 5, 0, None)],
                                 "cmid long, courseid long, completion int, gradepass double")
    enrol = spark.createDataFrame([(5, 7, "student"), (5, 8, "student")], "courseid long, userid long, role string")
    log = spark.createDataFrame([(70, "r", 7, 1, 10), (70, "r", 7, 2, 20), (70, "r", 8, 1, 30)],
                                "contextlevel int, crud string, userid long, contextinstanceid long, timecreated long")
    hist = spark.createDataFrame([(1, 1, 2, 7, 60.0, 40), (2, 1, 2, 8, 10.0, 40)],
                                 "id long, action int, itemid long, userid long, finalgrade double, timemodified long")
    all_ = {r.userid: r for r in completion.course_completion_of(rules, mods, enrol, log, hist, "ALL").collect()}
    any_ = {r.userid: r for r in completion.course_completion_of(rules, mods, enrol, log, hist, "ANY").collect()}
    assert (all_[7].completed, all_[7].timecompleted, all_[7].percent) == (True, 40, 100.0)
    assert (all_[8].completed, all_[8].percent) == (False, 50.0)
    assert (any_[8].completed, any_[8].timecompleted) == (True, 30)


def test_dates_and_a_grade(spark):
    """Activity 2 has closed and needs half the points in activity 1; activity 3 is not open yet."""
    access = {"purpose": "access", "courseid": 5}
    rules = rules_frame(spark, [access | {"ruleid": 1, "kind": "date_until", "cmid": 2, "timepoint": 100},
                                access | {"ruleid": 2, "kind": "grade", "cmid": 2, "itemid": 1, "minpercent": Decimal(50)},
                                access | {"ruleid": 3, "kind": "date_from", "cmid": 3, "timepoint": 500}])
    mods = spark.createDataFrame([(k, 5, True, 100.0) for k in (1, 2, 3)], "cmid long, courseid long, visible boolean, grademax double")
    enrol = spark.createDataFrame([(5, 7, "student"), (5, 8, "student")], "courseid long, userid long, role string")
    hist = spark.createDataFrame([(1, 1, 1, 7, 70.0, 1)],
                                 "id long, action int, itemid long, userid long, finalgrade double, timemodified long")
    members = spark.createDataFrame([], schema_of("group_members"))
    got = {(r.userid, r.cmid): r.unmet_rules for r in completion.availability_matrix_of(rules, mods, enrol, hist, members, now=200).collect()}
    assert got == {(7, 1): [], (7, 2): [1], (7, 3): [3], (8, 1): [], (8, 2): [1, 2], (8, 3): [3]}


def test_chains_and_circles(spark):
    """Course k+1 requires course k; 20 and 21 require each other; 22 requires one of them."""
    rule = lambda i, course, kind, **more: {"ruleid": i, "purpose": "completion", "courseid": course, "kind": kind, "negated": False} | more
    rules = [rule(1, 1, "date", timepoint=50)] + [rule(k, k, "course", prerequisite=k - 1) for k in range(2, 9)]
    rules += [rule(k, k, "date", timepoint=k * 10) for k in range(102, 104)]
    rules += [rule(20, 20, "course", prerequisite=21), rule(21, 21, "course", prerequisite=20), rule(22, 22, "course", prerequisite=20),
              rule(23, 21, "date", timepoint=7), rule(24, 30, "date", timepoint=10**12)]
    courses = [*range(1, 9), 20, 21, 22, 30, 40]
    table = lambda name, rows: spark.createDataFrame([[r.get(f) for f in schema_of(name).names] for r in rows], schema_of(name))
    students = table("enrolments", [{"courseid": c, "userid": u, "role": "student"} for c in courses for u in (5, 6) if (c, u) != (4, 6)])
    empty = [table(name, []) for name in ("course_modules", "logstore", "grade_history")]
    run = lambda mode: {(r.courseid, r.userid): r.timecompleted for r in completion.course_completion_of(
        table("course_rules", rules), empty[0], students, *empty[1:], mode).collect() if r.completed}
    assert run("ALL") == {(c, u): 50 for c in range(1, 9) for u in (5, 6) if u == 5 or c < 4}
    assert run("ANY") == run("ALL") | {(c, u): 7 for c in (20, 21, 22) for u in (5, 6)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_availability(spark, data_root, folder):
    tables, grades = rows_of(spark, f"{data_root}/{folder}")
    modules = {m.cmid: m for m in tables["course_modules"]}
    groups, groupings = defaultdict(set), defaultdict(set)
    for m in tables["group_members"]:
        if m.userid is not None:
            groups[m.courseid, m.userid].add(m.groupid)
            groupings[m.courseid, m.userid].update(m.groupings or [])

    def met(r, user):
        if r.kind in ("date_from", "date_until"):
            held = r.timepoint is not None and (r.timepoint <= completion.NOW) == (r.kind == "date_from")
        elif r.kind == "grade":
            grade = grades.get((r.itemid, user))
            held = grade is not None and grade.finalgrade is not None
            top = modules[r.itemid].grademax if held and r.itemid in modules else None
            for bound, fits in ((r.minpercent, lambda p, b: p >= b), (r.maxpercent, lambda p, b: p < b)):
                held = held and (bound is None or top is not None and fits(grade.finalgrade * 100, bound * top))
        elif r.kind == "group":
            held = bool(groups[r.courseid, user]) if r.groupid is None else r.groupid in groups[r.courseid, user]
        else:
            held = r.grouping in groupings[r.courseid, user]
        return held != r.negated

    rules = defaultdict(list)
    for r in tables["course_rules"]:
        if r.purpose == "access":
            rules[r.cmid].append(r)
    students = {(e.courseid, e.userid) for e in tables["enrolments"] if e.role == "student"}
    wanted = {(m.cmid, u): sorted(r.ruleid for r in rules[m.cmid] if r.courseid == c and not met(r, u))
              for m in modules.values() if m.visible for c, u in students if c == m.courseid}
    got = completion.availability_matrix(spark, f"{data_root}/{folder}").collect()
    assert {(r.cmid, r.userid): r.unmet_rules for r in got} == wanted and len(got) == len(wanted)
    assert all(r.available == (not r.unmet_rules) and r.conditions - r.met == len(r.unmet_rules) for r in got)
    assert {r.available for r in got} == {True, False}

import bisect
import random

from pyspark.sql import functions as F

from campusflow.plans.engagement import bucket_of


def test_bucket_matches_brute_force(spark):
    random.seed(9)
    rows = []
    for course in range(30):
        start = random.randint(0, 1000)
        n = random.choice([4, 10])
        # equal ends happen when a course is shorter than its number of ranges
        ends = sorted(start + random.randint(0, 40) for _ in range(n))
        for _ in range(20):
            t = random.randint(start - 5, start + 50)
            rows.append((course, start, ends, n, t))
    df = spark.createDataFrame(rows, "courseid long, c_start long, ends array<long>, n_ranges long, t long")
    got = [(r.courseid, r.t, r.b) for r in df.select("courseid", "t", bucket_of(F.col("t")).alias("b")).collect()]
    for (course, start, ends, n, t), (_, _, b) in zip(rows, got):
        want = -1 if t < start else bisect.bisect_right(ends, t)
        assert b == want, (start, ends, t, b)
        # range i holds t exactly when start <= t < ends[i], i.e. when 0 <= bucket <= i
        for i in range(n):
            assert (start <= t < ends[i]) == (0 <= b <= i)

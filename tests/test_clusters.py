"""Clusters of job shapes: the jobs are read once, however often clustering goes over them."""

from jobcost.plans import stats


def test_jobs_are_read_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    jobs = spark.range(400).selectExpr("1 + id % 7 as num_cores", "id % 31 as mem_gb", "60 * id as walltime_secs")
    jobs = jobs.mapInPandas(counted, jobs.schema)
    monkeypatch.setattr(stats, "job_table", lambda *_: jobs)
    found = stats.job_shape_clusters(spark, "", k=3).collect()
    assert len(found) == 3 and sum(r.jobs for r in found) == 400
    assert read.value == 400

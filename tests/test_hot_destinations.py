from trialguard.operators.reports import hot_destinations


def test_hot_destinations_need_no_window_over_all_sites(spark):
    rows = [("A",)] * 50 + [(f"S{n}",) for n in range(50)] + [(None,)] * 900
    found = hot_destinations(spark.createDataFrame(rows, "destination_site string"))
    assert [tuple(r) for r in found.collect()] == [("A", 50.0)]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert hot_destinations(found.select("destination_site").limit(0)).collect() == []

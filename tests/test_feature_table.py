"""The member feature table is put together from written parts."""

from offerloom.plans import member


def test_last_plan_only_joins_written_parts(spark, sf001, monkeypatch, tmp_path):
    plans = []
    write = member.feeds.write_table

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args, **options)

    monkeypatch.setattr(member.feeds, "write_table", noted)
    assert member.member_feature_table(spark, sf001, str(tmp_path / "table")).count() > 0
    assert len(plans) == 1 and "Window" not in plans[0]

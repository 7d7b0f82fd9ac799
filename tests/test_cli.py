"""The command-line runner finds every report and job."""


def test_live_reports_over_a_drained_run(spark, data_root, scratch):
    import os

    from sitepulse.live import live_leaderboard, live_stats_report, scoreboard, stats_table
    from sitepulse.plans.common import visits_topic
    from sitepulse.sources.topics import Topic
    from sitepulse.streaming import jobs

    out = f"{scratch}/live"
    outputs = jobs.AnalyticsOutputs(log_path=f"{out}/visit_log",
                                    carts=Topic("site.carts", path=f"{out}/carts"),
                                    scoreboard=scoreboard(out), checkpoints=f"{out}/checkpoints",
                                    stats_table=stats_table(out))
    jobs.await_all(jobs.start_website_analytics(
        spark, visits_topic(os.path.join(data_root, "sf0.001")), outputs))
    board = live_leaderboard(spark, out).orderBy("position").collect()
    assert [r.position for r in board] == list(range(1, len(board) + 1))
    assert all(a.score >= b.score for a, b in zip(board, board[1:]))
    report = live_stats_report(spark, out).first()
    assert (report.total_records, report.latest_id) == (0, 0)   # the only window is still open


def test_live_stats_go_to_a_database_when_one_is_named():
    from sitepulse.live import stats_table
    from sitepulse.sources.tables import JdbcTable

    url = "jdbc:mariadb://db.example/site"
    assert stats_table("/out", url) == JdbcTable(url, "visit_stats")
    assert stats_table("/out/").path == "/out/visit_stats"

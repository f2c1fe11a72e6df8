"""A six-match league worked out by hand: lags, form rates and both opponent lookups.

Teams A, B and C; ppda_att is 100 (A), 200 (B) or 300 (C) plus the match id,
so each value shows which match it came from. All names are made up.
"""

from __future__ import annotations

import datetime as dt

from kickstat.operators.features import FeatureBuild

MATCHES = [  # match_id, date, home, away, home goals, away goals
    ("1", "2021-08-01", "A", "B", 2, 0),
    ("2", "2021-08-08", "C", "A", 1, 1),
    ("3", "2021-08-15", "B", "C", 3, 1),
    ("4", "2021-08-22", "B", "A", 0, 1),
    ("5", "2021-08-29", "A", "C", 0, 2),
    ("6", "2021-09-05", "A", "B", 4, 4),
]
BASE = {"A": 100, "B": 200, "C": 300}

EXPECTED = {  # (team, match): rank, goals lags 1-3, win, draw, loss, ppda_att, opp default, opp own_rank
    ("A", "1"): (5, None, None, None, 0.0, 0.0, 0.0, None, None, None),
    ("A", "2"): (4, 2, None, None, 0.2, 0.0, 0.0, 101, None, None),
    ("A", "4"): (3, 1, 2, None, 0.2, 0.2, 0.0, 102, 203, 201),
    ("A", "5"): (2, 1, 1, 2, 0.4, 0.2, 0.0, 104, 303, 302),
    ("A", "6"): (1, 0, 1, 1, 0.4, 0.2, 0.2, 105, 204, 204),
    ("B", "1"): (4, None, None, None, 0.0, 0.0, 0.0, None, None, 101),
    ("B", "3"): (3, 0, None, None, 0.0, 0.0, 0.2, 201, 302, None),
    ("B", "4"): (2, 3, 0, None, 0.2, 0.0, 0.2, 203, 102, 104),
    ("B", "6"): (1, 0, 3, 0, 0.2, 0.0, 0.4, 204, 105, 105),
    ("C", "2"): (3, None, None, None, 0.0, 0.0, 0.0, None, 101, 102),
    ("C", "3"): (2, 1, None, None, 0.0, 0.2, 0.0, 302, 201, 203),
    ("C", "5"): (1, 1, 1, None, 0.0, 0.2, 0.2, 303, 104, 105),
}


def tables(spark):
    rosters, log = [], []
    for mid, day, home, away, hg, ag in MATCHES:
        for team, side, gf, ga in ((home, "h", hg, ag), (away, "a", ag, hg)):
            rosters.append((mid, f"{mid}{side}", str(gf), "1", "0.5", "0", "0", "0.1", "0.2", "0.3",
                            team, side, f"{day} 00:00:00"))
            other = away if team == home else home
            log.append((team, f"{day} 15:00:00", int(gf > ga), int(gf == ga), int(gf < ga),
                        float(BASE[team] + int(mid)), 10.0, float(BASE[other] + int(mid)), 11.0, "L"))
    r = spark.createDataFrame(rosters, "match_id string, id string, goals string, shots string, xG string, "
                                       "key_passes string, assists string, xA string, xGChain string, "
                                       "xGBuildup string, team string, h_a string, match_date string")
    lg = spark.createDataFrame(log, "team string, date string, wins bigint, draws bigint, loses bigint, "
                                    "ppda_att double, ppda_def double, ppda_allowed_att double, "
                                    "ppda_allowed_def double, league string")
    return r, lg


def test_golden_six_matches(spark):
    rosters, log = tables(spark)
    build = FeatureBuild(rosters, log, ["L"])
    own = {(r.team, r.match_id): r for r in build.training("previous").collect()}
    odd = {(r.team, r.match_id): r for r in build.training("own_rank").collect()}
    assert set(own) == set(EXPECTED)
    for key, (rank, g1, g2, g3, w, d, l, ppda, opp, opp_own) in EXPECTED.items():
        row = own[key]
        assert row.match_rank == rank
        assert (row.goals_lag_1, row.goals_lag_2, row.goals_lag_3) == (g1, g2, g3)
        assert (row.win_rate, row.draw_rate, row.loss_rate) == (w, d, l)
        assert row.ppda_att == ppda
        assert row.ppda_att_opp == opp, key
        assert odd[key].ppda_att_opp == opp_own, key
        assert row.short_date == row.match_date == dt.date.fromisoformat(
            next(m[1] for m in MATCHES if m[0] == key[1]))


def test_rates_count_missing_history_as_zero(spark):
    rosters, log = tables(spark)
    # Drop A's league row of match 2: the gap counts 0 and the next match has no pressing.
    log = log.where("NOT (team = 'A' AND date LIKE '2021-08-08%')")
    rows = {(r.team, r.match_id): r for r in FeatureBuild(rosters, log, ["L"]).training().collect()}
    assert rows[("A", "4")].ppda_att is None
    assert rows[("A", "4")].draw_rate == 0.0
    assert rows[("A", "5")].win_rate == 0.4

"""Extraction jobs read back what the renderer wrote, and reject what it broke."""

from __future__ import annotations

import datetime as dt

from kickstat.functions.text import decode_payload, unescape_entities
from kickstat.operators import extract as ex
from tests.pages import WEB_PAGES_DDL, escape, fetch, script


def entry(pid, goals, xg, player="P"):
    return {"id": pid, "goals": goals, "own_goals": "0", "shots": "1", "xG": xg, "time": "90",
            "player_id": f"9{pid}", "team_id": "7", "position": "FW", "player": player,
            "h_a": "h", "yellow_card": "0", "red_card": None, "key_passes": "2",
            "assists": "0", "xA": "0.1", "xGChain": "0.2", "xGBuildup": "0.3", "positionOrder": "1"}


def test_decoding_keeps_utf8_and_symbols(spark):
    text = '{"a": "Kaquelmün 100% + \'x\' \\\\ é", "n": null, "q": "1.5"}'
    df = spark.createDataFrame([(escape(text),), ("\\\\x41 \\'q\\'",)], "s string")
    got = [r[0] for r in df.select(decode_payload("s")).collect()]
    assert got[0] == text
    assert got[1] == "\\x41 'q'"


def test_entities_decode_once(spark):
    df = spark.createDataFrame([("A &amp; B &amp;lt; &#39;C&#39;",)], "s string")
    assert df.select(unescape_entities("s")).first()[0] == "A & B &lt; 'C'"


def test_sitemap_ids_are_digits_only(spark):
    xml = ("<urlset><url><loc>https://x/match/0123</loc><lastmod>2021-01-01</lastmod></url>"
           "<url><loc>https://x/match/0123</loc></url><url><loc>https://x/player/9</loc></url></urlset>")
    pages = spark.createDataFrame([fetch(1, "/sitemap-00-0.xml", xml), fetch(2, "/match/77", xml)],
                                  WEB_PAGES_DDL)
    assert [(r.match_id, r.listings) for r in ex.sitemap_match_ids(pages).collect()] == [("0123", 2)]


def test_marker_outside_script_does_not_count(spark):
    html = "<p>rostersData</p>" + script("other", {"a": 1})
    pages = spark.createDataFrame([fetch(1, "/match/9", html)], WEB_PAGES_DDL)
    assert ex.embedded_payloads(pages).where("marker = 'rostersData'").count() == 0

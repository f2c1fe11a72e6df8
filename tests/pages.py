"""Render small crawl pages the way the statistics site writes them.

Everything here is made up for the tests: hosts, teams, players and numbers.
"""

from __future__ import annotations

import datetime as dt
import json
import re

HOST = "https://www.pitchfeed.example"
SAFE = re.compile(rb"[A-Za-z0-9 ._\-]")


def escape(text: str) -> str:
    """Every UTF-8 byte outside [A-Za-z0-9 ._-] as \\xNN, as the site does."""
    out = []
    for b in text.encode("utf-8"):
        ch = bytes([b])
        out.append(ch.decode() if SAFE.fullmatch(ch) else f"\\x{b:02X}")
    return "".join(out)


def script(var: str, payload) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return f"<script>\n\tvar {var}\t= JSON.parse('{escape(text)}');\n</script>"


def match_page(match_id: str, home: str, away: str, title_date: str, rosters, info=None,
               extra: str = "") -> str:
    info = info or {"id": match_id, "league": "EPL", "season": "2021"}
    return (f"<html><head><title>{home} vs {away} ({title_date}) | PitchFeed</title></head><body>"
            f"<label class=\"switch\">Show minutes</label>"
            f"<label for=\"team-home\">{home.replace('&', '&amp;')}</label>"
            f"<label for=\"team-away\">{away.replace('&', '&amp;')}</label>"
            f"<script></script>{script('match_info', info)}{extra}"
            f"{script('rostersData', rosters) if rosters is not None else ''}</body></html>")


def roster(entries: dict[str, dict]) -> dict:
    return entries


def league_page(teams: dict, players: list) -> str:
    return (f"<html><head><title>League</title></head><body>{script('datesData', {'n': 1})}"
            f"{script('teamsData', teams)}{script('playersData', players)}</body></html>")


def fetch(page_id: int, path: str, html: str | None, status: int = 200,
          at: str = "2022-01-17 10:00:00") -> tuple:
    return (page_id, f"{HOST}{path}", dt.datetime.fromisoformat(at), status, html)


WEB_PAGES_DDL = "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string"

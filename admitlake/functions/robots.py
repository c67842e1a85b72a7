"""Robots rules, evaluated inside Arrow-batched tasks with the standard
library's ``urllib.robotparser`` (first matching rule wins, no wildcards)."""

from __future__ import annotations

import re
from urllib import robotparser

# Files that a task remembers; beyond it starts anew.
REMEMBERED = 2000


def _thousandths(line: re.Match) -> str:
    """A delay in whole thousandths of a second: the parser reads whole numbers only."""
    return f"{line[1]}{round(float(line[2]) * 1000)}"


class RobotsCache:
    """Parsed robots files of one task, keyed by their text."""

    def __init__(self):
        self._parsers: dict = {}

    def parser(self, robots_txt):
        key = robots_txt or ""
        rp = self._parsers.get(key)
        if rp is None:
            rp = robotparser.RobotFileParser()
            rp.parse(re.sub(r"(?im)^(\s*crawl-delay\s*:\s*)([0-9]+(?:\.[0-9]+)?)(?=\s*(?:#.*)?$)", _thousandths, key).splitlines())
            if len(self._parsers) >= REMEMBERED:
                self._parsers.clear()
            self._parsers[key] = rp
        return rp

    def verdict(self, robots_txt, agent: str, url: str):
        """(allowed, crawl_delay) of one url for one agent."""
        rp = self.parser(robots_txt)
        delay = rp.crawl_delay(agent)
        return bool(rp.can_fetch(agent, url)), (None if delay is None else delay / 1000)

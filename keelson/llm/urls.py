"""Allows or blocks web addresses by pattern rules, indexed by one literal token each.

A rule is a regular expression. From it follow literal tokens (runs of letters and digits)
that every address it fits contains. The index files each rule under the one of
its tokens that occurs in the fewest addresses. An address looks up its own
tokens, and only the rules found that way run their regular expressions. Rules without
such a token run on every address.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[a-z0-9]+")


#: Parts of a regular expression: escapes, character classes, and all else by the character.
_PARTS = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|.", re.S)


class Rule(NamedTuple):
    """``pattern`` is searched for in host + path; ``\\b`` and ``\\w`` go by ASCII."""

    name: str
    allow: bool
    pattern: str


def literal_tokens(pattern: str) -> set[str]:
    """Tokens, lower-cased, that every text with a match of ``pattern`` has, cut off by other characters on both sides.

    Only plain characters outside of groups count, and none where there are alternatives.
    """
    parts, depth, flat = _PARTS.findall(pattern), 0, []  # flat: plain characters; "/" for an edge of a token, "" for what is unknown
    if re.match(r"\(\?[a-zA-Z]*x", pattern):
        return set()
    for part in parts:
        if part == "(":
            depth += 1
            flat.append("")
        elif part == ")":
            depth -= 1
        elif depth:
            continue
        elif part == "|":
            return set()
        elif part in ("*", "?", "{"):
            flat[-1:] = [""]
        elif part in ("^", "$", r"\b", r"\A", r"\Z") or part[0] == "\\" and not part[1].isalnum():
            flat.append("/")
        elif len(part) > 1 or part in ".+}":
            flat.append("")
        else:
            flat.append(part.lower() if part.isascii() and part.isalnum() else "/")
    text = "".join(x or "?" for x in flat)
    return set(re.findall(r"(?<=/)[a-z0-9]+(?=/)", text))


def site_rule(site: str, allow: bool) -> Rule:
    """A rule for a host with all its subdomains and a path that starts as given: ``example.com/en/``."""
    host, slash, path = site.partition("/")
    edge = r"\b" if host[:1].isascii() and host[:1].isalnum() else ""
    return Rule(site, allow, rf"^(?:[^/]*\.)?{edge}{re.escape(host.lower())}" + (re.escape(slash + path) or "(?:/|$)"))


def read_rules(lines: Iterable[str]) -> list[Rule]:
    """Rules from lines ``block <regular expression>`` or ``allow ...``; blank lines and those with # are left out."""
    split = [line.split(None, 1) for line in map(str.strip, lines) if line and not line.startswith("#")]
    if bad := [" ".join(x) for x in split if len(x) < 2 or x[0] not in ("allow", "block")]:
        raise ValueError(f"not a rule: {bad[0]}")
    return [Rule(pattern, verdict == "allow", pattern) for verdict, pattern in split]


def junk_rules() -> list[Rule]:
    """The rules for junk that come with the library."""
    return read_rules(files(__package__).joinpath("junk_addresses.txt").read_text("utf-8").splitlines())


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rarest(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str | None, list[int]]:
    """Rule numbers by the token of each that the fewest addresses contain; by None, if it has no token."""
    tokens = [literal_tokens(rule.pattern) for rule in rules]
    every = sorted(set().union(*tokens))
    own = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    wanted = F.broadcast(addresses.sparkSession.createDataFrame([(t,) for t in every], "token string"))
    counts = dict(addresses.select(F.explode(own).alias("token")).join(wanted, "token").groupBy("token").count().collect())
    index = defaultdict(list)
    for i, found in enumerate(tokens):
        index[min(found, key=lambda t: (counts.get(t, 0), t), default=None)].append(i)
    return dict(index)


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule], other_rules: Sequence[Rule] = ()) -> DataFrame:
    """``pages`` with host, path, rule and verdict of their ``url``.

    Of the site rules that fit, the one with the longest name decides and is named
    in ``rule``; equally long ones go by name. Where none fits, rule is null and the longest fitting
    one of ``other_rules`` gives the verdict; else it is ``allow``. A null url, or one without
    ``://``, has an empty host and path, and is allowed. Columns of ``pages`` with the new names are replaced.
    All rules go to every task, so they have to fit in its memory.
    """
    rules = [*site_rules, *other_rules]
    kept = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")))
    split = pages.select(kept.alias("page"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    index = _rarest(split, rules) if rules else {}
    ranks = [(i < len(site_rules), len(rule.name), rule.name) for i, rule in enumerate(rules)]

    def judge(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fits = [re.compile(rule.pattern, re.ASCII).search for rule in rules]
        for hosts, paths in columns:
            out = []
            for address in map("".join, zip(hosts.to_pylist(), paths.to_pylist())):
                tokens = {*_TOKEN.findall(address.lower()), None} if address else ()
                near = (i for token in tokens for i in index.get(token, ()))
                best = max((i for i in near if fits[i](address)), key=ranks.__getitem__, default=None)
                out.append({"rule": rules[best].name if best is not None and ranks[best][0] else None,
                            "verdict": "allow" if best is None or rules[best].allow else "block"})
            yield pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    found = F.arrow_udf(judge, "struct<rule:string,verdict:string>").asNondeterministic()
    return split.withColumn("judged", found("host", "path")).select("page.*", "host", "path", "judged.*")

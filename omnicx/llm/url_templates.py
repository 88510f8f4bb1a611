"""URL filter: explicit host rules, and path templates rejected by their share of bad labelled pages.

Only DataFrame functions are used. The path templates of a host form a tree,
built level by level over distinct paths, not pages: a segment stays as it is
if it has enough pages and differs from its siblings in how many bad ones it
has; all others become a wildcard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import stored

#: Rule (host and path together), verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A segment with fewer pages never stays apart.
MIN_PAGES = 20
#: Standard errors by which a segment's bad share must differ from its siblings' to stay apart from them.
APART = 2.0
#: A template counts as if it had so many more pages with the overall share of bad ones.
PRIOR_PAGES = 10
REJECT_FROM = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://`."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it, and whose path starts the URL's."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
    return F.coalesce(*(F.when(fits(r), r) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def path_templates(pages: DataFrame) -> DataFrame:
    """(host, form, template, pages, labelled, bad) for the distinct path forms of (host, form, bad).

    `form` is a path whose segments with digits are wildcards already. `bad`
    is 1 or 0 for a labelled page, else null. Paths are followed to their last
    segment, or until so few pages share a template that all below is a wildcard.
    """
    forms = pages.groupBy("host", "form").agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"),
                                              F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    tree = stored(forms.withColumn("parts", F.split(F.substr("form", F.lit(2)), "/", -1)).withColumn("template", F.lit("")), "forms")
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    done, level = [], 0
    while not done or not tree.isEmpty():
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        nodes = tree.groupBy("host", "template", "part").agg(*sums)
        parents = nodes.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")))
        rate = F.expr("try_divide(all_bad, all_labelled)")
        gap = F.abs(F.expr("try_divide(bad, labelled) - try_divide(all_bad - bad, all_labelled - labelled)"))
        error = F.sqrt(rate * (1 - rate) * F.expr("try_divide(1, labelled) + try_divide(1, all_labelled - labelled)"))
        alone = F.col("pages") == F.col("all_pages")
        apart = F.coalesce(gap > APART * error, F.lit(False))
        kept = (nodes.join(parents, ["host", "template"])
                .where((F.col("pages") >= MIN_PAGES) & (alone | apart))
                .select("host", "template", "part", F.lit(True).alias("own")))
        large = parents.where(F.col("all_pages") >= MIN_PAGES).select("host", "template", F.lit(True).alias("large"))
        left = F.size("parts") - level
        segments = (F.when(F.col("large").isNull(), F.repeat(F.lit("/*"), left))
                    .otherwise(F.concat(F.lit("/"), F.when(F.col("own"), F.col("part")).otherwise("*"))))
        grown = stored(tree.join(kept, ["host", "template", "part"], "left").join(large, ["host", "template"], "left")
                       .withColumn("ended", F.col("large").isNull() | (left == 1))
                       .withColumn("template", F.concat("template", segments)).drop("part", "own", "large"), "tree")
        done.append(grown.where("ended").drop("parts", "ended"))
        tree, level = grown.where("not ended").drop("ended"), level + 1
    return reduce(DataFrame.union, done)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), template and bad_share for every row of `pages`.

    The longest fitting rule decides; without one, the page is blocked if its
    template's smoothed share of bad pages is at least `REJECT_FROM`. `labels`
    (page_id, bad) marks some pages as bad (1) or good (0); nulls are left out
    and the worst of several labels counts. A null URL, or one without `://`,
    has an empty host and path and is judged like any other. Repeated rows are
    judged alike, other columns are ignored, and without labels only rules block.
    """
    host, path = url_parts(pages[url_col].cast("string"))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("form", F.regexp_replace("path", r"[^/]*[0-9][^/]*", "*"))
    marks = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    templates = path_templates(rows.join(marks, "page_id", "left"))
    shares = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    overall = templates.agg(F.coalesce(F.expr("try_divide(sum(bad), sum(labelled))"), F.lit(0.0)).alias("overall"))
    smoothed = (F.col("bad") + PRIOR_PAGES * F.col("overall")) / (F.col("labelled") + PRIOR_PAGES)
    judged = templates.select("host", "form", "template").join(
        shares.join(F.broadcast(overall)).select("host", "template", smoothed.alias("bad_share")), ["host", "template"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F)
    return (rows.join(judged, ["host", "form"], "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    by_rule.otherwise(F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")).alias("verdict"),
                    "template", "bad_share"))

"""A quality classifier made of readable rules over text statistics."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.staging import stage_table

STATISTICS = ["words", "word_length", "upper", "digits", "symbols", "stops", "distinct_words", "distinct_lines"]
Condition = tuple[str, bool, float]  # statistic, at most (else above), threshold
Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` of a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(F.trim(text), r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    size = F.greatest(F.length(text), F.lit(1))
    return F.struct(
        F.size(words).cast("double").alias("words"),
        (size / F.size(words)).alias("word_length"),
        (F.regexp_count(text, F.lit(r"\p{Lu}")) / size).alias("upper"),
        (F.regexp_count(text, F.lit(r"\p{Nd}")) / size).alias("digits"),
        (F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{Nd}\s.,;:?'\"()-]")) / size).alias("symbols"),
        (F.regexp_count(text, F.lit(r"[.?]")) / F.size(words)).alias("stops"),
        (F.size(F.array_distinct(words)) / F.size(words)).alias("distinct_words"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"),
    )


def _tree_rules(node, path: Rule = ()) -> set[Rule]:
    """The path to every node below the root; paths are sorted, so that equal rules meet."""
    rules = {tuple(sorted(path))} if path else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        rules |= _tree_rules(node.leftChild(), (*path, (name, True, threshold)))
        rules |= _tree_rules(node.rightChild(), (*path, (name, False, threshold)))
    return rules


def rule_column(rule: Rule, statistics: str = "statistics") -> Column:
    """A rule as a condition on the struct column ``statistics``."""
    return reduce(lambda x, y: x & y, [F.col(f"{statistics}.{name}") <= t if below else F.col(f"{statistics}.{name}") > t for name, below, t in rule])


class QualityRules:
    """Weighted rules; ``score`` compiles them to one Spark expression."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self, statistics: str = "statistics") -> Column:
        parts = [F.when(rule_column(rule, statistics), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(lambda x, y: x + y, parts, F.lit(self.intercept))))


def fit_quality(labelled: DataFrame, most_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> QualityRules:
    """Learn from labelled texts (``doc_id``, ``text``, ``label`` 0 or 1; rows with a null label are left out).

    Uses at most ``most_rows`` rows, those that come first by a hash of
    ``doc_id``.  A small random forest proposes rules, one for each path in a
    tree, and a logistic regression with an L1 penalty keeps those that add
    something.  Without labels of both kinds every text scores the share of
    label 1 (0.5 if there are none).
    """
    rows = labelled.where("label IN (0, 1)").select("doc_id", "text", F.col("label").cast("double").alias("label"))
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).distinct()
    sample = rows.join(chosen, "doc_id", "left_semi").select("label", text_statistics(F.col("text")).alias("statistics"))
    sample = stage_table(sample, label="quality-sample").coalesce(2)  # a few MB at most, read once per step of the fits
    ones, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if ones in (0, n):
        p = ones / n if n else 0.5
        return QualityRules(max(-20.0, min(20.0, (p - 0.5) * 40)), {})
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample.select("label", "statistics.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
    rules = sorted(set().union(*(_tree_rules(tree._call_java("rootNode")) for tree in forest.trees)))
    fired = sample.select("label", *(rule_column(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired).select("label", "features")
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(fired)
    return QualityRules(float(fit.intercept), {rule: float(w) for rule, w in zip(rules, fit.coefficients) if w})

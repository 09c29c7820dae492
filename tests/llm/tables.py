"""Small made-up tables for the corpus operators."""

DOCS = "doc_id long, text string, id long, count string, fp long, path string"


def documents(spark, texts, first=0):
    """Documents with ids from ``first`` on, and extra columns named like ones the operators use inside."""
    rows = [(first + i, t, i, "x", 7, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df, *columns, key="doc_id"):
    return {r[key]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}

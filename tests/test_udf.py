from tributary.functions.udf import apply_function, safe_name


def test_apply_function_keeps_nulls(spark):
    df = spark.createDataFrame([(1.25,), (None,), (-3.5,)], "t double")
    got = [r[0] for r in df.select(apply_function("t", lambda v: "quente" if v > 0 else "frio", "string")).collect()]
    assert got == ["quente", None, "frio"]


def test_safe_names():
    assert [safe_name(t) for t in (" Ração Nº 7", "a  b", "ß/?", "")] == ["_racao_n_7", "a__b", "", ""]
    assert safe_name(safe_name("Ó Ç-1")) == safe_name("Ó Ç-1")

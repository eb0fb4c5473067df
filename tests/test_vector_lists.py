from rankloom.operators.vector_lists import VectorLists
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples


def test_batch_loads_only_referenced_vectors(spark):
    vectors_df = spark.range(1000).selectExpr("id AS key", "array(float(id)) AS vector")
    samples = [(1, [700, None, 3, 5000], 10), (2, [3], None)]
    samples_df = create_local_df(
        spark, samples, "id int, entries array<bigint>, target bigint"
    ).coalesce(1)

    def compute(batch):
        n_loaded = [len(batch.catalogue.matrix)] * batch.rows.num_rows
        return {"product": batch.shape.sum(batch.target_products()), "n_held": n_loaded}

    result_df = VectorLists(samples_df, ["id"], 4, vectors_df, 1).map(
        compute, "product double, n_held int"
    )
    assert collect_sorted_tuples(result_df) == [(1, 7030.0, 4), (2, 0.0, 4)]

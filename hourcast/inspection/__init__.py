"""Individual workflow steps, exposed as queries that take ``(spark, data_dir)``.

The jobs fuse these steps into a few passes. To debug a result, use these queries to inspect a single
operator's output on the same tables. They also serve as minimal usage examples for each operator.
"""

"""Column-expression helpers; all of them run JVM-side inside codegen."""

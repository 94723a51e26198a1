"""Column expressions shared by the jobs. All run JVM-side inside whole-stage codegen."""

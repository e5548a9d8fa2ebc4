"""Column expressions (JVM-side, codegen-friendly) and the HTML parse stage."""

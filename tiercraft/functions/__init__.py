"""Pure, row-wise column expressions evaluated in the JVM."""

"""Column expressions shared by all jobs. They are built-ins throughout and stay in the JVM."""

"""End-to-end jobs that read the inputs, run the operators and write the outputs."""

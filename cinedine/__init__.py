"""Set-based Spark jobs for a film catalogue and a restaurant ordering system.

The package turns parameterised reports, rule-based bulk updates, change-driven
reactions (audit logs, cascades, guards) and validated multi-table workflows
into DataFrame transformations that Catalyst can plan and a cluster can run.

Layout:
    sources    declared table schemas, readers and snapshot writers
    functions  shared column expressions and consecutive-id assignment
    operators  the operators themselves, DataFrame in, DataFrame out
    plans      ready-made jobs that read a catalogue folder and run one operator
    streaming  the change-driven operators over Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

-- Lines an agent delivered again, byte for byte, per agent.
WITH copies AS (
    SELECT agent, line, count(*) AS n FROM agent_lines
    WHERE line <> '' AND NOT starts_with(line, '#') GROUP BY agent, line
)
SELECT agent, sum(n - 1) AS replays, count(*) AS distinct_replayed FROM copies WHERE n > 1 GROUP BY agent

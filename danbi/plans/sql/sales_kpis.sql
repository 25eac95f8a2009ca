WITH {{kpis}}
SELECT * FROM kpis

-- planned_to_installed_conversion: the full result computed from the landing tables.
WITH p AS (SELECT ProjectID, min(delivery_period) AS first_planned FROM utility_1_planned_der WHERE ProjectID IS NOT NULL GROUP BY ProjectID), c AS (SELECT p.ProjectID, min(i.delivery_period) AS inst FROM p JOIN utility_1_install_der i ON p.ProjectID = i.ProjectID AND i.delivery_period >= p.first_planned GROUP BY p.ProjectID) SELECT first_planned, count(*) AS planned_projects, count(inst) AS converted, avg((CAST(split_part(inst,'-',1) AS INTEGER)*12 + CAST(split_part(inst,'-',2) AS INTEGER)) - (CAST(split_part(first_planned,'-',1) AS INTEGER)*12 + CAST(split_part(first_planned,'-',2) AS INTEGER))) AS mean_months FROM p LEFT JOIN c ON p.ProjectID = c.ProjectID GROUP BY first_planned

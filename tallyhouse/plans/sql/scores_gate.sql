-- Best score per group of candidate models, accurate when strictly above 8.
SELECT group_id, max(score) AS best_score,
       CASE WHEN max(score) > 8 THEN 'accurate' ELSE 'inaccurate' END AS label
FROM model_scores GROUP BY group_id

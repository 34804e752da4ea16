SELECT order_id, user_id, CASE WHEN eval_set = 'prior' THEN 'history' ELSE 'target' END AS role
FROM orders WHERE eval_set IN ('prior', 'train')

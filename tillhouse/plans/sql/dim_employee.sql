SELECT employee_id, employee_name, tax_id
FROM employees

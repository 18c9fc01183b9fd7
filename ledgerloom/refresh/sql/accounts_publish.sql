SELECT id, name, account_type, chart_template_id, code FROM account_templates

"""SPDX licence expressions, such as `(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND Zlib`."""

import re
from collections.abc import Callable

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
# A WITH exception waives some obligations, so the license's score is scaled by this factor.
_EXCEPTION_RESTRICTION_FACTOR = 0.75


def parse_expression(text: bytes, start: int = 0) -> tuple[list[str] | None, int]:
    """Parse the expression at `start` using the shunting-yard algorithm.

    Returns the postfix tokens (None if the expression is malformed) and the end offset. Operators
    are case-insensitive. Parsing stops at the end of the line, at an unsupported character, or
    where other words follow a complete expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    end = start
    while token_match := _TOKEN.match(text, end):
        token = token_match[1].decode()
        operator = token.upper()
        if (operator in _PRECEDENCE or token == ")") == expects_operand:
            break
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        elif operator in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(operator)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
        end = token_match.end()
    return (
        None
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    ), end


def evaluate(
    postfix: list[str], score_fn: Callable[[str], float]
) -> tuple[float, set[str]]:
    """Return the restriction score of a postfix expression and the licenses it references.

    `score_fn` scores a single license. AND takes the maximum score because all operands apply.
    OR takes the minimum because the least restrictive operand can be chosen.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((score_fn(token), {token}))
            continue
        (right, right_licenses), (left, licenses) = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append((left * _EXCEPTION_RESTRICTION_FACTOR, licenses))
        else:
            licenses |= right_licenses
            stack.append(
                (max(left, right) if token == "AND" else min(left, right), licenses)
            )
    return stack[0]
